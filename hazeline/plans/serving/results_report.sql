-- uses: detection_latency, alerts_by_level, recent_alerts, trends_listing
SELECT section, line_no, sensor_id, pollutant, level, ts, value, alerts, avg_value, max_value
FROM (
    SELECT 'levels' AS section, row_number() OVER (ORDER BY level NULLS LAST)::INT AS line_no, * FROM alerts_by_level
    UNION ALL BY NAME
    SELECT 'latency' AS section, 1 AS line_no, avg_seconds AS avg_value, max_seconds AS max_value FROM detection_latency
    UNION ALL BY NAME
    SELECT 'recent' AS section, * FROM recent_alerts WHERE line_no <= 10
    UNION ALL BY NAME
    SELECT 'trends' AS section, *, month AS ts FROM trends_listing WHERE line_no <= 10
)
