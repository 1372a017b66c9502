-- uses: located_readings
WITH RECURSIVE spots AS (
    SELECT date_trunc('hour', ts) AS hour, floor(2 * lon)::INT AS x, floor(2 * lat)::INT AS y, max(value) AS peak,
           row_number() OVER (ORDER BY hour, x, y) AS n
    FROM located_readings WHERE source IS DISTINCT FROM 'synthetic' AND value > 35.4 GROUP BY 1, 2, 3
), links AS (
    SELECT a.n AS a, b.n AS b
    FROM spots a JOIN spots b ON b.hour BETWEEN a.hour - INTERVAL 1 HOUR AND a.hour + INTERVAL 1 HOUR
    WHERE abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1
), reach(origin, n) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION
    SELECT origin, b FROM reach JOIN links ON a = n AND b > origin
)
SELECT min(hour) AS first_hour, arg_min(x, n) AS cell_x, arg_min(y, n) AS cell_y, max(hour) AS last_hour,
       count(*) AS spots, count(DISTINCT (x, y)) AS cells, max(peak) AS peak_value
FROM spots JOIN (SELECT n, min(origin) AS origin FROM reach GROUP BY n) USING (n) GROUP BY origin
