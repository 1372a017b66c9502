-- uses: feed_records
SELECT response_id, record_no, source, sensor_id, pollutant, value, unit, lat, lon, ts
FROM feed_records WHERE value BETWEEN 0 AND 1000
