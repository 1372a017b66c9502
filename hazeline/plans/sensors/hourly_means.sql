-- uses: usable_readings
SELECT sensor_id, date_trunc('hour', ts) AS hour, avg(value) AS value, count(*) AS readings, max(value) AS peak
FROM usable_readings GROUP BY ALL
