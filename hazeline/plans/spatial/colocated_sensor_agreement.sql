-- uses: paired_hours
SELECT source_a, sensor_a, source_b, sensor_b, count(hour) AS hours, avg(value_a) AS avg_a, avg(value_b) AS avg_b,
       avg(abs(value_a - value_b)) AS mean_abs_diff,
       CASE WHEN max(value_a) - min(value_a) >= 1e-9 AND max(value_b) - min(value_b) >= 1e-9
            THEN corr(value_a, value_b) END AS correlation
FROM paired_hours WHERE source_a < source_b GROUP BY ALL HAVING count(hour) >= 24
