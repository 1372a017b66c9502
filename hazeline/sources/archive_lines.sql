-- The typed data lines of the archive files, each with the verdict of a backfill.
WITH split AS (
    SELECT file_path, list_transform(
        list_filter(string_split_regex(csv_text, '\r?\n'), lambda line: line <> ''),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field))) AS lines
    FROM archive_files
), lines AS (
    SELECT file_path, lines[1] AS header, unnest(lines[2:]) AS fields, generate_subscripts(lines[2:], 1) AS line_no
    FROM split
), typed AS (
    SELECT file_path, line_no, list_contains(header, 'location_id') AS names_location,
           fields[list_position(header, 'location_id')] AS location_id,
           fields[list_position(header, 'parameter')] AS parameter,
           try_cast(fields[list_position(header, 'datetime')] AS TIMESTAMPTZ) AS ts,
           try_cast(fields[list_position(header, 'value')] AS DOUBLE) AS value,
           try_cast(fields[list_position(header, 'lat')] AS DOUBLE) AS lat,
           try_cast(fields[list_position(header, 'lon')] AS DOUBLE) AS lon
    FROM lines
)
SELECT *, CASE WHEN parameter IS DISTINCT FROM 'pm25' THEN 'other_parameter' WHEN ts IS NULL THEN 'bad_time'
               WHEN value + lat + lon IS NULL THEN 'bad_number' ELSE 'kept' END AS verdict
FROM typed
