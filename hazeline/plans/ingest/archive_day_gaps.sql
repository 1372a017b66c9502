-- uses: wanted_files
WITH days AS (
    SELECT w.*, csv_text IS NOT NULL AS present, f.file_path IS NOT NULL AS listed,
           count(csv_text) OVER (PARTITION BY request_id, location ORDER BY day) AS present_so_far
    FROM (SELECT DISTINCT * FROM wanted_files) w LEFT JOIN archive_files f ON f.file_path = w.file_path
)
SELECT request_id, location, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days,
       count(*) FILTER (listed)::INT AS unreadable_days
FROM days WHERE NOT present GROUP BY request_id, location, present_so_far
