-- The points of the alert layer, without their GeoJSON text.
SELECT row_number() OVER (ORDER BY ts DESC NULLS FIRST, id DESC)::INT AS feature_no,
       id, sensor_id, pollutant, level, value, ts, lon, lat
FROM alerts WHERE lat IS NOT NULL AND lon IS NOT NULL QUALIFY feature_no <= 500
