SELECT count(*) AS alerts, round(avg(epoch_us(ingested_at) - epoch_us(ts)) / 1e5) / 10 AS avg_seconds,
       round(max(epoch_us(ingested_at) - epoch_us(ts)) / 1e5) / 10 AS max_seconds
FROM alerts
