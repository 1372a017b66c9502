WITH delays AS (
    SELECT date_trunc('month', ts) AS month, source, (epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS stream,
           (epoch_us(date_trunc('hour', ts - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR) - epoch_us(ts)) / 1e6 AS batch
    FROM alerts WHERE ts IS NOT NULL
)
SELECT month, source, count(*) AS alerts, avg(stream) AS stream_avg, max(stream) AS stream_max,
       avg(batch) AS batch_avg, max(batch) AS batch_max, count(*) FILTER (stream < batch) AS stream_first
FROM delays GROUP BY ALL
