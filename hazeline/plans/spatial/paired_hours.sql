-- The hours shared by stations of different sources within 1 km, each pair in both orders. Every pair also has one
-- row without an hour, so that pairs which share none are listed too.
-- uses: located_readings
WITH stations AS (
    FROM located_readings WHERE source <> 'synthetic'
    QUALIFY row_number() OVER (PARTITION BY source, sensor_id ORDER BY ts DESC, id DESC) = 1
), pairs AS (
    SELECT a.source AS source_a, a.sensor_id AS sensor_a, b.source AS source_b, b.sensor_id AS sensor_b,
           12742 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS km
    FROM stations a JOIN stations b ON a.source <> b.source WHERE km <= 1
), hours AS (
    SELECT source, sensor_id, date_trunc('hour', ts) AS hour, avg(value) AS value FROM located_readings GROUP BY ALL
)
SELECT pairs.*, a.hour, a.value AS value_a, b.value AS value_b
FROM pairs
JOIN hours a ON a.source = source_a AND a.sensor_id = sensor_a
JOIN hours b ON b.source = source_b AND b.sensor_id = sensor_b AND b.hour = a.hour
UNION ALL BY NAME
FROM pairs
