-- uses: located_alerts
WITH RECURSIVE points AS (
    SELECT date_trunc('month', ts) AS month, lat, lon, count(*) AS alerts, row_number() OVER (ORDER BY month, lat, lon) AS n
    FROM located_alerts WHERE ts IS NOT NULL GROUP BY 1, 2, 3
), links AS (
    SELECT a.n AS a, b.n AS b FROM points a JOIN points b USING (month)
    WHERE 12742 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 25
), cores AS (
    SELECT a AS n FROM links GROUP BY a HAVING count(*) >= 4
), reach(origin, n) AS (
    SELECT n, n FROM cores
    UNION
    SELECT origin, b FROM reach JOIN cores USING (n) JOIN links ON a = n
)
SELECT p.month, p.lat, p.lon, p.alerts,
       CASE WHEN p.n IN (FROM cores) THEN 'core' WHEN origin IS NOT NULL THEN 'border' ELSE 'noise' END AS role,
       named.lat AS cluster_lat, named.lon AS cluster_lon
FROM points p LEFT JOIN (SELECT n, min(origin) AS origin FROM reach GROUP BY n) r ON r.n = p.n
LEFT JOIN points named ON named.n = origin
