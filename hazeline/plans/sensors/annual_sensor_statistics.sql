-- uses: daily_means
WITH days AS (
    SELECT *, year(day)::INT AS year, count(*) OVER (PARTITION BY sensor_id, year ORDER BY mean_value) AS at_most,
           count(*) OVER (PARTITION BY sensor_id, year) AS n
    FROM daily_means WHERE hours >= 18
)
SELECT sensor_id, year, count(*)::INT AS days, avg(mean_value) AS annual_mean,
       min(mean_value) FILTER (100 * at_most >= 98 * n) AS p98, count(*) FILTER (mean_value - 35.4 > 1e-7)::INT AS days_over
FROM days GROUP BY ALL
