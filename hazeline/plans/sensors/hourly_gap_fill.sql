-- uses: hourly_means
WITH spans AS (
    SELECT *, date_diff('hour', hour, lead(hour) OVER w) AS hours, lead(value) OVER w AS next_value
    FROM hourly_means WINDOW w AS (PARTITION BY sensor_id ORDER BY hour)
)
SELECT sensor_id, hour, value, readings, false AS filled FROM hourly_means
UNION ALL
SELECT sensor_id, hour + to_hours(k), (value * (hours - k) + next_value * k) / hours, 0, true
FROM (SELECT *, unnest(range(1, hours)) AS k FROM spans WHERE hours BETWEEN 2 AND 7)
