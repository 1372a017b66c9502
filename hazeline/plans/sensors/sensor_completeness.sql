-- uses: hourly_means
WITH months AS (
    SELECT sensor_id, unnest(generate_series(date_trunc('month', min(hour)), max(hour), INTERVAL 1 MONTH)) AS month
    FROM hourly_means GROUP BY sensor_id
), marks AS (
    SELECT sensor_id, date_trunc('month', hour) AS month, hour FROM hourly_means
    UNION ALL
    SELECT sensor_id, month, unnest([month - INTERVAL 1 HOUR, month + INTERVAL 1 MONTH]) FROM months
), gaps AS (
    SELECT *, date_diff('hour', lag(hour) OVER (PARTITION BY sensor_id, month ORDER BY hour), hour) - 1 AS gap FROM marks
)
SELECT sensor_id, month, (count(*) - 2)::INT AS hours_reported,
       (count(*) - 2) / (24 * day(last_day(month))) AS completeness, max(gap)::INT AS longest_gap_hours
FROM gaps GROUP BY sensor_id, month
