-- uses: located_readings
WITH points AS (
    SELECT ts::DATE AS day, sensor_id, lat, lon, avg(value) AS mean
    FROM located_readings WHERE source IS DISTINCT FROM 'synthetic' GROUP BY ALL
), rings AS (
    SELECT DISTINCT lat, lon, (floor(4 * lat) + unnest(range(-3, 4)))::INT AS cell_y FROM points
), nodes AS (
    SELECT *, (cell_y + 0.5) / 4 AS node_lat, (cell_x + 0.5) / 4 AS node_lon,
           12742 * asin(sqrt(least(1, sin(radians(node_lat - lat) / 2) ** 2
               + cos(radians(lat)) * cos(radians(node_lat)) * sin(radians(node_lon - lon) / 2) ** 2))) AS km
    FROM (SELECT *, unnest(range(-720, 720))::INT AS cell_x FROM rings WHERE cell_y BETWEEN -360 AND 359)
)
SELECT day, cell_x, cell_y, count(*) AS points, sum(mean / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS estimate
FROM points JOIN nodes USING (lat, lon) WHERE km <= 50 GROUP BY ALL
