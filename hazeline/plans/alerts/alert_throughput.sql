SELECT date_trunc('hour', ingested_at) AS hour, count(*) AS alerts, max(in_second) AS peak_per_second,
       avg(epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS avg_latency,
       max(epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS max_latency
FROM (SELECT *, count(*) OVER (PARTITION BY date_trunc('second', ingested_at)) AS in_second FROM alerts)
GROUP BY ALL
