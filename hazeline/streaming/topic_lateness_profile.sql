-- uses: decoded_messages
WITH lagged AS (
    SELECT *, epoch_us(max(ts) OVER (ORDER BY arrived_at, msg_offset)) - epoch_us(ts) AS lag
    FROM decoded_messages WHERE ts IS NOT NULL
)
SELECT allowance_seconds, (SELECT count(*) FROM lagged) AS messages, count(lag) AS late_messages,
       count(*) FILTER (pollutant = 'pm25' AND value > 35.4) AS late_breaches
FROM unnest([0, 60, 600, 3600, 21600, 86400]) allowances(allowance_seconds)
LEFT JOIN lagged ON lag > allowance_seconds * 1000000::BIGINT GROUP BY 1
