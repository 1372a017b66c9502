SELECT level, count(*) AS alerts FROM alerts GROUP BY ALL
