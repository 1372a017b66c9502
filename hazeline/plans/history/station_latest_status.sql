-- uses: graded_readings
SELECT source, sensor_id, id, ts, value, lat, lon, category, ts < max(ts) OVER () - INTERVAL 1 HOUR AS stale
FROM graded_readings WHERE source IS NOT NULL AND sensor_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, sensor_id ORDER BY ts DESC, id DESC) = 1
