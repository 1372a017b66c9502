-- uses: usable_readings
WITH months AS (SELECT sensor_id, date_trunc('month', ts) AS month, avg(value) AS mean FROM usable_readings GROUP BY ALL)
SELECT now.sensor_id, now.month, now.mean AS avg_value, m.mean AS prev_month_avg, y.mean AS prev_year_avg,
       now.mean / nullif(m.mean, 0) AS month_ratio, now.mean / nullif(y.mean, 0) AS year_ratio
FROM months now
LEFT JOIN months m ON m.sensor_id = now.sensor_id AND m.month = now.month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.sensor_id = now.sensor_id AND y.month = now.month - INTERVAL 12 MONTH
