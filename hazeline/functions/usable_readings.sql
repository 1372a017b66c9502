-- Possible PM2.5 values with a sensor and a time.
SELECT * FROM readings
WHERE pollutant = 'pm25' AND value BETWEEN 0 AND 1000 AND NOT isnan(value) AND sensor_id IS NOT NULL AND ts IS NOT NULL
