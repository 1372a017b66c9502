-- uses: decoded_messages
SELECT sensor_id, arrived_at AS last_seen, lead(arrived_at) OVER (PARTITION BY sensor_id ORDER BY arrived_at) AS back_at
FROM decoded_messages WHERE sensor_id IS NOT NULL
QUALIFY coalesce(back_at, (SELECT max(arrived_at) FROM reading_messages)) > last_seen + INTERVAL 1 HOUR
