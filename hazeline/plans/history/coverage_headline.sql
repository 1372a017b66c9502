SELECT count(*) AS readings, count(DISTINCT sensor_id) AS stations, count(DISTINCT source) AS sources
FROM readings WHERE pollutant = 'pm25'
