-- uses: hourly_means
WITH spans AS (
    SELECT now.sensor_id, now.hour, now.value AS hourly_value, past.value, date_diff('hour', past.hour, now.hour) AS k,
           if(max(past.value) OVER w = 0, 1, greatest(min(past.value) OVER w / max(past.value) OVER w, 0.5)) AS weight
    FROM hourly_means now JOIN hourly_means past
      ON past.sensor_id = now.sensor_id AND epoch_us(now.hour) - epoch_us(past.hour) BETWEEN 0 AND 11 * 3600000000
    WINDOW w AS (PARTITION BY now.sensor_id, now.hour)
)
SELECT sensor_id, hour, hourly_value, count(*)::INT AS hours_used, weight,
       CASE WHEN bool_or(k IN (1, 2)) THEN sum(value * pow(weight, k)) / sum(pow(weight, k)) END AS nowcast
FROM spans GROUP BY sensor_id, hour, hourly_value, weight
