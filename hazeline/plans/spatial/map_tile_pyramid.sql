-- uses: located_readings
SELECT zoom::INT AS zoom, least(floor(2 ** zoom * (lon + 180) / 360), 2 ** zoom - 1)::INT AS tile_x,
       floor(2 ** zoom * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2)::INT AS tile_y,
       count(*) AS readings, count(DISTINCT sensor_id) AS sensors, avg(value) AS avg_value, max(value) AS max_value
FROM (SELECT *, unnest(range(13)) AS zoom FROM located_readings WHERE abs(lat) <= 85.05) GROUP BY ALL
