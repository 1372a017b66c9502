-- One unscreened reading per record of the distinct, successful responses.
WITH listed AS (
    SELECT DISTINCT *, json_extract(body, CASE source
        WHEN 'openaq' THEN '$.results' WHEN 'airnow' THEN '$' WHEN 'purpleair' THEN '$.data' END) AS records
    FROM (SELECT * REPLACE (try_cast(body AS JSON) AS body) FROM feed_responses WHERE outcome = 'ok')
), records AS (
    SELECT *, unnest(json_extract(records, '$[*]')) AS r, generate_subscripts(json_extract(records, '$[*]'), 1) AS n,
           json_extract_string(body, '$.fields[*]') AS fields
    FROM listed
), paths AS (
    SELECT *, CASE source
        WHEN 'openaq' THEN ['$.sensorsId', '$.value', '$.coordinates.latitude', '$.coordinates.longitude']
        WHEN 'airnow' THEN [if((r ->> 'FullAQSCode') <> '', '$.FullAQSCode', '$.SiteName'),
                            '$.Value', '$.Latitude', '$.Longitude']
        ELSE list_transform(['sensor_index', 'pm2.5', 'latitude', 'longitude'],
                            lambda name: '$[' || (list_position(fields, name) - 1) || ']') END AS path
    FROM records WHERE json_type(r) = if(source = 'purpleair', 'ARRAY', 'OBJECT')
)
SELECT poll_id, page, response_id, n::INT AS record_no, source,
       if(json_exists(r, path[1]), coalesce(r ->> path[1], 'None'), 'unknown') AS sensor_id, 'pm25' AS pollutant,
       if((r ->> path[2]) <> '', try_cast(r ->> path[2] AS DOUBLE), 0) AS value,
       if(source = 'airnow' AND json_exists(r, '$.Unit'), r ->> 'Unit', 'ug/m3') AS unit,
       try_cast(r ->> path[3] AS DOUBLE) AS lat, try_cast(r ->> path[4] AS DOUBLE) AS lon, fetched_at AS ts,
       r ->> if(source = 'openaq', '$.datetime.utc', '$.UTC') AS observed
FROM paths
