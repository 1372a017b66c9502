-- uses: usable_messages
FROM usable_messages WHERE ts BETWEEN arrived_at - INTERVAL 1 HOUR AND arrived_at + INTERVAL 1 HOUR
