-- uses: feed_records
WITH aged AS (
    SELECT source, ts, (epoch_us(ts) - epoch_us(try_cast(observed AS TIMESTAMPTZ))) / 1e6 AS age
    FROM feed_records WHERE source <> 'purpleair'
)
SELECT source, date_trunc('hour', ts) AS hour, count(*) AS records, count(*) - count(age) AS undated,
       count(*) FILTER (age > 7200) AS stale, avg(age) AS avg_age, max(age) AS max_age
FROM aged GROUP BY ALL
