-- uses: graded_readings
SELECT id, sensor_id, ts, aqi, category AS level FROM graded_readings WHERE aqi >= 101 AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id, aqi ORDER BY ts, id) = 1
