-- uses: located_readings
WITH edges AS (
    SELECT place_id, unnest(outline) AS a, unnest(outline[2:] || outline[:1]) AS b
    FROM places WHERE len(outline) >= 3 AND len(list_filter(outline, lambda c: c.lon + c.lat IS NULL)) = 0
), inside AS (
    SELECT place_id, p.lat, p.lon
    FROM (SELECT DISTINCT lat, lon FROM located_readings) p
    JOIN edges ON (a.lat > p.lat) <> (b.lat > p.lat) AND p.lon < (b.lon - a.lon) * (p.lat - a.lat) / (b.lat - a.lat) + a.lon
    GROUP BY ALL HAVING count(*) % 2 = 1
)
SELECT place_id, date_trunc('month', ts) AS month, count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
       avg(value) AS avg_value, max(value) AS max_value
FROM located_readings JOIN inside USING (lat, lon) GROUP BY ALL
