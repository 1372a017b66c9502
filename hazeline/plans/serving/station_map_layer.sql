-- uses: graded_readings
WITH newest AS (
    SELECT *, row_number() OVER (ORDER BY ts DESC NULLS FIRST, id DESC) AS n
    FROM graded_readings WHERE lat IS NOT NULL AND lon IS NOT NULL QUALIFY n <= 5000
)
SELECT row_number() OVER (ORDER BY n)::INT AS feature_no, sensor_id, source, value, aqi, category, lon, lat
FROM (FROM newest QUALIFY n = min(n) OVER (PARTITION BY sensor_id)) WHERE aqi IS NOT NULL
