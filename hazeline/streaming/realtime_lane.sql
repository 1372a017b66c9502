-- uses: live_ingest, aqi_bands
WITH breaches AS MATERIALIZED (
    SELECT r.*, round_even(slope * (least(value, cap) - c_lo) + aqi_lo, 0) AS aqi, category,
           row_number() OVER (ORDER BY ts, response_id, record_no) AS place
    FROM live_ingest r JOIN aqi_bands ON value > above AND value <= c_hi WHERE aqi >= 101
), walks AS (
    SELECT unnest(list_reduce(
        list([[epoch_us(ts), place]] ORDER BY place),
        lambda kept, next: if(next[1][1] >= kept[-1][1] + 3600000000, kept || next, kept))) AS alert
    FROM breaches GROUP BY sensor_id, aqi
)
SELECT source, sensor_id, pollutant, aqi AS value, category AS level, lat, lon, ts
FROM breaches WHERE place IN (SELECT alert[2] FROM walks)
