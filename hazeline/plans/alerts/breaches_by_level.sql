-- uses: graded_readings
SELECT category AS level, count(*) AS breaches, count(DISTINCT sensor_id) AS sensors, min(aqi) AS min_aqi,
       max(aqi) AS max_aqi
FROM graded_readings WHERE aqi >= 101 GROUP BY ALL
