-- uses: monthly_trends
SELECT row_number() OVER (ORDER BY month DESC NULLS FIRST, sensor_id NULLS LAST, pollutant NULLS LAST)::INT AS line_no,
       sensor_id, pollutant, month, round(round(avg_value * 10, 9)) / 10 AS avg_value,
       round(round(max_value * 10, 9)) / 10 AS max_value
FROM monthly_trends QUALIFY line_no <= 15
