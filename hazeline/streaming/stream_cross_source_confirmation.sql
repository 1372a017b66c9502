-- uses: timely_messages
WITH placed AS (
    SELECT *, floor(2 * lon) AS x, floor(2 * lat) AS y FROM timely_messages WHERE abs(lat) <= 90 AND abs(lon) <= 180
)
SELECT b.msg_offset, b.sensor_id, b.value, count(DISTINCT w.sensor_id) AS monitors, max(w.value) AS monitor_max,
       CASE WHEN monitor_max > 35.4 THEN 'confirmed' WHEN monitor_max IS NULL THEN 'unchecked' ELSE 'disputed' END AS verdict
FROM placed b LEFT JOIN (FROM placed WHERE source = 'airnow') w
  ON w.x = b.x AND w.y = b.y AND abs(epoch_us(w.ts) - epoch_us(b.ts)) <= 1800000000
WHERE b.source = 'purpleair' AND b.value > 35.4 GROUP BY b.msg_offset, b.sensor_id, b.value
