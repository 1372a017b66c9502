WITH boxes AS (
    SELECT place_id, list_transform(string_split(bbox, ','), lambda part: try_cast(part AS DOUBLE)) AS b,
           coalesce(len(b) = 4 AND len(list_filter(b, lambda x: isfinite(x))) = 4 AND b[1] <= b[3] AND b[2] <= b[4], false)
               AS box_valid
    FROM places
)
SELECT place_id, box_valid, if(box_valid, count(id), NULL) AS alerts,
       if(box_valid, count(DISTINCT sensor_id), NULL) AS sensors, max(ts) AS last_alert
FROM boxes LEFT JOIN alerts
  ON box_valid AND lon BETWEEN b[1] AND b[3] AND lat BETWEEN b[2] AND b[4] AND NOT isnan(lat + lon)
GROUP BY place_id, box_valid
