-- uses: usable_readings
WITH dated AS (SELECT *, ts::DATE AS day FROM usable_readings),
days AS (SELECT sensor_id, day, count(*) AS n, list(value ORDER BY value) AS v FROM dated GROUP BY ALL HAVING n >= 12),
centred AS (SELECT *, (v[(n + 1) // 2] + v[n // 2 + 1]) / 2 AS median FROM days),
spread AS (SELECT *, list_sort(list_transform(v, lambda x: abs(x - median))) AS d FROM centred),
scaled AS (SELECT sensor_id, day, median, (d[(n + 1) // 2] + d[n // 2 + 1]) / 2 AS mad FROM spread)
SELECT id, sensor_id, ts, value, median, mad, 0.6745 * (value - median) / mad AS score
FROM dated JOIN scaled USING (sensor_id, day) WHERE mad > 0 AND abs(score) > 3.5
