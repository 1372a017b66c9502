-- uses: detection_latency, alerts_by_level, recent_alerts
SELECT alerts AS total, coalesce(avg_seconds, 0) AS avg_latency, coalesce(max_seconds, 0) AS max_latency,
       (SELECT coalesce(list({'level': level, 'count': alerts} ORDER BY alerts DESC, level NULLS LAST), [])
        FROM alerts_by_level) AS by_level,
       (SELECT coalesce(list(struct_pack(sensor_id, level, value, ts) ORDER BY line_no), []) FROM recent_alerts) AS recent
FROM detection_latency
