SELECT id, source, sensor_id, value,
       CASE WHEN pollutant = 'pm25' AND (value IS NULL OR isnan(value) OR value < 0 OR value > 1000) THEN 'bad_value'
            WHEN lat IS NULL OR lon IS NULL THEN 'no_position'
            WHEN isnan(lat + lon) OR lon NOT BETWEEN -125 AND -66 OR lat NOT BETWEEN 24 AND 50 THEN 'outside_box'
       END AS reason
FROM readings WHERE reason IS NOT NULL
