-- uses: archive_lines
SELECT file_path, csv_text IS NOT NULL AS readable, count(verdict) AS data_lines,
       count(*) FILTER (verdict = 'other_parameter') AS other_parameter,
       count(*) FILTER (verdict = 'bad_time') AS bad_time, count(*) FILTER (verdict = 'bad_number') AS bad_number,
       count(*) FILTER (verdict = 'kept') AS kept,
       count(*) FILTER (verdict = 'kept' AND value NOT BETWEEN 0 AND 1000) AS out_of_range
FROM archive_files LEFT JOIN archive_lines USING (file_path) GROUP BY ALL
