-- uses: graded_messages
WITH breaches AS (FROM graded_messages WHERE aqi >= 101 AND arrived_at <= ts + INTERVAL 1 HOUR),
walks AS (
    SELECT unnest(list_reduce(
        list([[epoch_us(ts), msg_offset]] ORDER BY arrived_at, msg_offset),
        lambda kept, next: if(next[1][1] >= kept[-1][1] + 3600000000, kept || next, kept))) AS alert
    FROM breaches GROUP BY sensor_id, aqi
)
SELECT msg_offset, source, sensor_id, pollutant, aqi AS value, category AS level, lat, lon, ts
FROM breaches WHERE msg_offset IN (SELECT alert[2] FROM walks)
