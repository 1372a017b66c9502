-- uses: usable_messages
WITH history AS (
    SELECT sensor_id, value, count(*) OVER (PARTITION BY sensor_id ORDER BY value) AS at_most,
           count(*) OVER (PARTITION BY sensor_id) AS n
    FROM readings WHERE pollutant = 'pm25' AND value BETWEEN 0 AND 1000 AND NOT isnan(value)
), baselines AS (
    SELECT sensor_id, min(value) AS baseline FROM history WHERE n >= 100 AND 100 * at_most >= 99 * n GROUP BY ALL
)
SELECT msg_offset, sensor_id, ts, value, baseline
FROM usable_messages JOIN baselines USING (sensor_id) WHERE value > baseline
