SELECT id, first_value(id) OVER copies AS kept_id,
       (epoch_us(ingested_at) - epoch_us(first_value(ingested_at) OVER copies)) / 1e6 AS replay_seconds
FROM alerts
WINDOW copies AS (PARTITION BY source, sensor_id, pollutant, value, level, lat, lon, ts ORDER BY ingested_at, id)
QUALIFY id <> kept_id
