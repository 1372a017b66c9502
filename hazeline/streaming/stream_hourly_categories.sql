-- uses: timely_messages
SELECT date_trunc('hour', ts) AS hour, category, count(*) AS messages, count(DISTINCT sensor_id) AS sensors,
       avg(value) AS avg_value, max(value) AS max_value
FROM timely_messages GROUP BY ALL
