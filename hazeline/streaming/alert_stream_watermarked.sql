-- uses: graded_messages
WITH breaches AS MATERIALIZED (
    SELECT *, max(epoch_us(ts)) OVER (
        ORDER BY floor(epoch(arrived_at)) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3600000000 AS watermark
    FROM graded_messages WHERE aqi >= 101 AND ts IS NOT NULL
), walks AS (
    SELECT unnest(list_reduce(
        list([[watermark, epoch_us(ts), msg_offset]] ORDER BY arrived_at, msg_offset),
        lambda kept, next: if(next[1][1] >= kept[-1][2] + 3600000000, kept || next, kept))) AS alert
    FROM breaches WHERE watermark IS NULL OR epoch_us(ts) > watermark GROUP BY sensor_id, aqi
)
SELECT msg_offset, source, sensor_id, pollutant, aqi AS value, category AS level, lat, lon, ts
FROM breaches WHERE msg_offset IN (SELECT alert[3] FROM walks)
