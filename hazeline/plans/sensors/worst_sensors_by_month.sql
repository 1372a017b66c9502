-- uses: usable_readings
WITH sensors AS (
    SELECT date_trunc('month', ts) AS month, source, sensor_id, count(DISTINCT date_trunc('hour', ts))::INT AS hours,
           count(DISTINCT date_trunc('hour', ts)) FILTER (value > 35.4)::INT AS breach_hours, max(value) AS max_value
    FROM usable_readings WHERE source IS NOT NULL GROUP BY ALL
)
SELECT month, source,
       row_number() OVER (PARTITION BY month, source ORDER BY breach_hours DESC, max_value DESC, sensor_id)::INT AS rank,
       sensor_id, hours, breach_hours, max_value
FROM sensors WHERE breach_hours > 0 QUALIFY rank <= 10
