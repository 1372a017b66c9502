-- uses: graded_messages
SELECT source, sensor_id, pollutant, aqi AS value, category AS level, lat, lon, ts
FROM graded_messages WHERE aqi >= 101
QUALIFY row_number() OVER (PARTITION BY sensor_id, aqi ORDER BY arrived_at, msg_offset) = 1
