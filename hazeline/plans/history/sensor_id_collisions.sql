-- uses: usable_readings
WITH used AS (SELECT *, date_trunc('month', ts) AS month FROM usable_readings WHERE source IS NOT NULL),
blends AS (SELECT sensor_id, month, count(DISTINCT source)::INT AS sources, avg(value) AS blended_avg FROM used GROUP BY ALL)
SELECT sensor_id, month, source, sources, count(*) AS readings, avg(value) AS avg_value, blended_avg
FROM used JOIN blends USING (sensor_id, month) WHERE sources > 1 GROUP BY ALL
