-- uses: located_readings
WITH stations AS (
    FROM located_readings QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, id DESC) = 1
), measured AS (
    SELECT place_id, sensor_id, value, ts, 12742 * asin(sqrt(least(1, sin(radians(s.lat - p.lat) / 2) ** 2
        + cos(radians(p.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - p.lon) / 2) ** 2))) AS distance_km
    FROM places p JOIN stations s ON abs(p.lat) <= 90 AND abs(p.lon) <= 180 AND NOT isnan(p.lat + p.lon)
)
SELECT place_id, row_number() OVER (PARTITION BY place_id ORDER BY distance_km, sensor_id)::INT AS rank,
       sensor_id, distance_km, value, ts
FROM measured QUALIFY rank <= 5
