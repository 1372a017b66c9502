SELECT date_trunc('month', ts) AS month, sum(copies)::BIGINT AS rows_read, count(*) AS rows_written,
       min(id) AS min_id, max(id) AS max_id, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT * EXCLUDE (id), min(id) AS id, count(*) AS copies FROM readings GROUP BY ALL) GROUP BY ALL
