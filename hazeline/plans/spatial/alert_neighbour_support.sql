-- uses: located_alerts
WITH close AS (
    SELECT a.id, b.sensor_id AS other
    FROM located_alerts a JOIN located_alerts b ON b.ts BETWEEN a.ts - INTERVAL 30 MINUTE AND a.ts + INTERVAL 30 MINUTE
    WHERE 12742 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 10
)
SELECT id, sensor_id, count(DISTINCT other) FILTER (other <> sensor_id) AS neighbours
FROM located_alerts JOIN close USING (id) WHERE sensor_id IS NOT NULL GROUP BY ALL
