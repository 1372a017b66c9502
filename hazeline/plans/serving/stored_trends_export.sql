-- uses: monthly_trends
SELECT row_number() OVER (ORDER BY month DESC NULLS FIRST, sensor_id NULLS LAST, pollutant NULLS LAST) AS line_no,
       sensor_id, pollutant, month, round(avg_value + sign(avg_value) * 1e-9, 1) AS avg_value,
       round(max_value + sign(max_value) * 1e-9, 1) AS max_value
FROM monthly_trends
