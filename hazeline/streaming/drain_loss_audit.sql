-- uses: graded_messages
SELECT date_trunc('hour', arrived_at) AS hour, count(*) AS messages, count(*) FILTER (NOT readable) AS unreadable,
       count(*) FILTER (readable AND pollutant IS DISTINCT FROM 'pm25') AS other_pollutant,
       count(*) FILTER (pollutant = 'pm25' AND (value IS NULL OR value < 0)) AS invalid_value,
       count(*) FILTER (aqi < 101) AS below_threshold, count(*) FILTER (aqi >= 101) AS breaches,
       count(*) FILTER (aqi >= 101 AND n = 1) AS first_alerts, breaches / messages AS breach_share
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, aqi ORDER BY arrived_at, msg_offset) AS n FROM graded_messages)
GROUP BY 1
