-- uses: usable_readings, usable_messages
SELECT sensor_id, source, value, lat, lon, ts, lane
FROM (SELECT *, 'history' AS lane FROM usable_readings UNION ALL BY NAME SELECT *, 'stream' AS lane FROM usable_messages)
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, lane, id DESC, arrived_at, msg_offset) = 1
