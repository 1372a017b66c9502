-- uses: decoded_messages
SELECT msg_offset,
       CASE WHEN NOT readable THEN 'unreadable'
            WHEN sensor_id IS NULL OR pollutant IS NULL OR value IS NULL OR ts IS NULL THEN 'incomplete'
            ELSE 'ok' END AS status,
       source, sensor_id, pollutant, value, unit, lat, lon, ts
FROM decoded_messages
