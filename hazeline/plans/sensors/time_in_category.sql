-- uses: usable_readings, aqi_bands
WITH held AS (
    SELECT sensor_id, category, ts, date_trunc('month', ts) AS first_month,
           least(lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts, id), ts + INTERVAL 1 HOUR) AS held_until
    FROM usable_readings JOIN aqi_bands ON value > above AND value <= c_hi
), pieces AS (
    SELECT *, epoch_us(least(held_until, month + INTERVAL 1 MONTH)) - epoch_us(greatest(ts, month)) AS micros
    FROM (SELECT *, unnest([first_month, first_month + INTERVAL 1 MONTH]) AS month FROM held)
)
SELECT sensor_id, month, category, sum(micros) / 1e6 AS seconds,
       sum(micros) / sum(sum(micros)) OVER (PARTITION BY sensor_id, month) AS share
FROM pieces WHERE micros > 0 GROUP BY sensor_id, month, category
