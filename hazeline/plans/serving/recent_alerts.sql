SELECT row_number() OVER (ORDER BY ts DESC NULLS FIRST, id DESC)::INT AS line_no, sensor_id, pollutant, value, level, ts
FROM alerts QUALIFY line_no <= 15
