-- uses: located_readings
WITH cells AS (
    SELECT date_trunc('month', ts) AS month, floor(2 * lon)::INT AS cell_x, floor(2 * lat)::INT AS cell_y,
           avg(value) AS avg_value
    FROM located_readings WHERE source IS DISTINCT FROM 'synthetic' GROUP BY ALL
), months AS (
    SELECT month, count(*) AS n, avg(avg_value) AS m, stddev_pop(avg_value) AS s FROM cells GROUP BY ALL
), blocks AS (
    SELECT a.*, count(*) AS k, sum(b.avg_value) AS t
    FROM cells a JOIN cells b ON a.month = b.month AND abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1
    GROUP BY ALL
)
SELECT month, cell_x, cell_y, avg_value, k::INT AS block_cells,
       CASE WHEN k <> n AND s >= 1e-9 THEN (t - k * m) / (s * sqrt((n * k - k * k) / (n - 1))) END AS z_score
FROM blocks JOIN months USING (month)
