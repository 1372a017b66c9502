-- uses: usable_readings
SELECT id, sensor_id, ts, count(*) OVER w AS readings_24h, avg(value) OVER w AS avg_24h, max(value) OVER w AS max_24h
FROM usable_readings
WINDOW w AS (PARTITION BY sensor_id ORDER BY epoch_us(ts) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
