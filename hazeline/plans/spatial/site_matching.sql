WITH RECURSIVE newest AS (
    FROM readings
    WHERE source <> 'synthetic' AND sensor_id IS NOT NULL AND ts IS NOT NULL
      AND abs(lat) <= 90 AND abs(lon) <= 180 AND NOT isnan(lat + lon)
    QUALIFY row_number() OVER (PARTITION BY source, sensor_id ORDER BY ts DESC, id DESC) = 1
), stations AS (
    SELECT *, row_number() OVER (ORDER BY source, sensor_id) AS n FROM newest
), links AS (
    SELECT a.n AS a, b.n AS b FROM stations a JOIN stations b
      ON 12742 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
          + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 0.5
), reach(origin, n) AS (
    SELECT n, n FROM stations
    UNION
    SELECT origin, b FROM reach JOIN links ON a = n AND b > origin
)
SELECT s.source, s.sensor_id, named.source AS site_source, named.sensor_id AS site_sensor_id,
       count(*) OVER (PARTITION BY origin) AS site_stations
FROM stations s JOIN (SELECT n, min(origin) AS origin FROM reach GROUP BY n) r ON r.n = s.n
JOIN stations named ON named.n = origin
