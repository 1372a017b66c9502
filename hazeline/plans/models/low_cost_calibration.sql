-- uses: paired_hours
WITH hours AS (
    SELECT sensor_a AS sensor_id, sensor_b AS monitor_id, hour < '2025-07-01' AS trains, value_a AS x, value_b AS y
    FROM paired_hours WHERE source_a = 'purpleair' AND source_b = 'airnow'
    QUALIFY rank() OVER (PARTITION BY sensor_a ORDER BY km, sensor_b) = 1
), lines AS (
    SELECT sensor_id, count(*) AS train_hours, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM hours WHERE trains GROUP BY ALL HAVING count(*) >= 24 AND max(x) - min(x) > 1e-9
)
SELECT sensor_id, monitor_id, train_hours, count(*) FILTER (NOT trains) AS test_hours, slope, intercept,
       avg(abs(x - y)) FILTER (NOT trains) AS raw_mae, avg(abs(slope * x + intercept - y)) FILTER (NOT trains) AS corrected_mae
FROM hours JOIN lines USING (sensor_id) GROUP BY ALL
