WITH moves AS (
    SELECT *, (lat, lon) IS DISTINCT FROM lag((lat, lon)) OVER (PARTITION BY source, sensor_id ORDER BY ts, id) AS moved
    FROM readings
    WHERE source IS NOT NULL AND sensor_id IS NOT NULL AND ts IS NOT NULL
      AND abs(lat) <= 90 AND abs(lon) <= 180 AND NOT isnan(lat + lon)
), versions AS (
    SELECT *, count_if(moved) OVER (PARTITION BY source, sensor_id ORDER BY ts, id)::INT AS version FROM moves
)
SELECT source, sensor_id, version, lat, lon, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY source, sensor_id ORDER BY version) AS valid_to, count(*) AS readings
FROM versions GROUP BY source, sensor_id, version, lat, lon
