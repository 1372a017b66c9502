SELECT sensor_id, pollutant, date_trunc('month', ts) AS month, avg(value) AS avg_value, max(value) AS max_value
FROM readings GROUP BY ALL
