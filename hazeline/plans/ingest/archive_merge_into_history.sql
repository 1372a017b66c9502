-- uses: archive_lines
WITH old AS (
    SELECT * FROM readings
    WHERE source = 'openaq_archive' AND pollutant = 'pm25' AND sensor_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY sensor_id, ts)
), new AS (
    SELECT *, coalesce(location_id, nullif(regexp_extract(file_path, 'locationid=([^/]*)', 1), '')) AS sensor_id
    FROM archive_lines WHERE verdict = 'kept' AND file_path LIKE '%.csv.gz' AND sensor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id, ts ORDER BY file_path DESC, line_no DESC) = 1
)
SELECT sensor_id, ts, coalesce(new.value, old.value) AS value, coalesce(new.lat, old.lat) AS lat,
       coalesce(new.lon, old.lon) AS lon,
       CASE WHEN old.id IS NULL THEN 'inserted' WHEN new.file_path IS NULL THEN 'kept'
            WHEN new.value = old.value AND new.lat = old.lat AND new.lon = old.lon THEN 'unchanged'
            ELSE 'updated' END AS action
FROM old FULL JOIN new USING (sensor_id, ts)
