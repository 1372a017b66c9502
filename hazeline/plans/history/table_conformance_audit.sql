WITH rules(table_name, rule) AS (
    SELECT 'readings', unnest(['null_key', 'bad_position', 'bad_value'])
    UNION ALL
    SELECT 'alerts', unnest(['null_key', 'bad_position', 'bad_value', 'wrong_level', 'negative_latency'])
), stored AS (
    SELECT 'readings' AS table_name, * FROM readings
    UNION ALL BY NAME
    SELECT 'alerts' AS table_name, *, NOT EXISTS (
        FROM aqi_breakpoints WHERE category = level AND value BETWEEN aqi_lo AND aqi_hi AND NOT isnan(value)) AS misfiled
    FROM alerts
), judged AS (
    SELECT table_name, rule, id, CASE
        WHEN rule = 'null_key' THEN sensor_id IS NULL OR pollutant IS NULL OR ts IS NULL
        WHEN rule = 'bad_position' THEN (lat IS NULL) <> (lon IS NULL) OR abs(lat) > 90 OR abs(lon) > 180 OR isnan(lat + lon)
        WHEN rule = 'wrong_level' THEN misfiled
        WHEN rule = 'negative_latency' THEN ingested_at < ts
        WHEN table_name = 'readings' THEN pollutant = 'pm25' AND (value IS NULL OR isnan(value) OR value NOT BETWEEN 0 AND 1000)
        ELSE value IS NULL OR isnan(value) OR value NOT BETWEEN 101 AND 500 OR value <> floor(value) END AS broken
    FROM rules LEFT JOIN stored USING (table_name)
)
SELECT table_name, rule, count(id) AS rows_checked, count(id) FILTER (broken) AS violations,
       min(id) FILTER (broken) AS first_id
FROM judged GROUP BY ALL
