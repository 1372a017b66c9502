-- uses: graded_readings
SELECT least(floor(16 * (lon + 180) / 360), 15)::INT AS tile_x,
       floor(16 * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2)::INT AS tile_y,
       sensor_id, source, value, aqi, category, lon, lat
FROM graded_readings WHERE abs(lat) <= 85.05 AND abs(lon) <= 180 AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, sensor_id ORDER BY ts DESC, id DESC) = 1 AND aqi IS NOT NULL
