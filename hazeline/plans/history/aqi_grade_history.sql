-- uses: graded_readings
SELECT id, value, aqi, category, coalesce(color, '#6b7280') AS color FROM graded_readings
