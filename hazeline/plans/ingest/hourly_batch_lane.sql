-- uses: live_ingest
SELECT sensor_id, pollutant, date_trunc('month', ts) AS month, avg(value) AS avg_value, max(value) AS max_value,
       count(response_id) AS new_readings
FROM (FROM readings UNION ALL BY NAME FROM live_ingest) GROUP BY ALL
