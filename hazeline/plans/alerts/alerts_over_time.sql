SELECT date_trunc('hour', ts) AS hour, level, count(*) AS alerts, count(DISTINCT sensor_id) AS sensors,
       sum(count(*)) OVER (PARTITION BY level ORDER BY hour)::BIGINT AS running_alerts
FROM alerts WHERE ts IS NOT NULL GROUP BY 1, 2
