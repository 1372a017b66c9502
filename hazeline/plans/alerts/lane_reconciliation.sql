-- uses: usable_readings
WITH measured AS (
    SELECT sensor_id, date_trunc('hour', ts) AS hour, count(*) AS n, count(*) FILTER (value > 35.4) AS high
    FROM usable_readings GROUP BY ALL
), raised AS (
    SELECT sensor_id, date_trunc('hour', ts) AS hour, count(*) AS stored
    FROM alerts WHERE sensor_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)
SELECT sensor_id, hour, coalesce(n, 0) AS readings, coalesce(high, 0) AS breaches, coalesce(stored, 0) AS alerts,
       CASE WHEN high > 0 AND stored > 0 THEN 'both' WHEN high > 0 THEN 'missed'
            WHEN n > 0 THEN 'contradicted' ELSE 'unobserved' END AS status
FROM measured FULL JOIN raised USING (sensor_id, hour) WHERE high > 0 OR stored > 0
