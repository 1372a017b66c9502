-- uses: hourly_means
SELECT sensor_id, hour::DATE AS day, count(*)::INT AS hours, avg(value) AS mean_value FROM hourly_means GROUP BY ALL
