-- uses: usable_messages
WITH accepted AS (
    FROM usable_messages QUALIFY coalesce(ts > max(ts) OVER (
        PARTITION BY sensor_id ORDER BY arrived_at, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT msg_offset, sensor_id, ts, value, lag(category) OVER w AS from_category, category AS to_category,
       value > lag(value) OVER w AS worse
FROM accepted WINDOW w AS (PARTITION BY sensor_id ORDER BY ts) QUALIFY from_category <> to_category
