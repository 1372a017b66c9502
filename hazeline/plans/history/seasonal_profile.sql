-- uses: usable_readings
SELECT sensor_id, month(ts)::INT AS month_of_year, count(DISTINCT year(ts))::INT AS years, count(*) AS readings,
       avg(value) AS avg_value, max(value) AS max_value,
       avg(value) / nullif(avg(avg(value)) OVER (PARTITION BY sensor_id), 0) AS seasonal_index
FROM usable_readings GROUP BY 1, 2
