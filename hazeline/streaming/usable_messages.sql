-- uses: graded_messages
FROM graded_messages WHERE pollutant = 'pm25' AND sensor_id IS NOT NULL AND value BETWEEN 0 AND 1000 AND ts IS NOT NULL
