-- uses: graded_readings
WITH settings AS (
    SELECT threshold, unnest([15, 60, 360, 1440]) AS window_minutes FROM unnest([101, 151, 201, 301]) t(threshold)
), used AS (
    FROM graded_readings WHERE value BETWEEN 0 AND 1000 AND NOT isnan(value) AND sensor_id IS NOT NULL AND ts IS NOT NULL
), walks AS (
    SELECT threshold, window_minutes, sensor_id, count(*) AS breaches, list_reduce(
        list([epoch_us(ts), 1] ORDER BY ts),
        lambda kept, next: if(next[1] >= kept[1] + window_minutes * 60000000::BIGINT, [next[1], kept[2] + 1], kept)
    )[2] AS alerts
    FROM settings JOIN used ON aqi >= threshold GROUP BY threshold, window_minutes, sensor_id, aqi
)
SELECT threshold, window_minutes, coalesce(sum(breaches), 0)::BIGINT AS breaches,
       coalesce(sum(alerts), 0)::BIGINT AS alerts, count(DISTINCT sensor_id) AS sensors
FROM settings LEFT JOIN walks USING (threshold, window_minutes) GROUP BY ALL
