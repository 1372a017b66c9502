-- uses: located_alerts
SELECT floor(2 * lon)::INT AS cell_x, floor(2 * lat)::INT AS cell_y, count(*) AS alerts,
       count(DISTINCT sensor_id) AS sensors, count(DISTINCT ts::DATE) AS alert_days,
       max(value) FILTER (NOT isnan(value)) AS max_aqi,
       row_number() OVER (ORDER BY count(*) DESC, cell_x, cell_y)::INT AS rank
FROM located_alerts GROUP BY 1, 2
