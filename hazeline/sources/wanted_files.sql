-- The file of every request, listed location and day.
WITH entries AS (
    SELECT *, trim(unnest(string_split(locations, ',')), e' \t\r\n') AS location FROM backfill_requests
), days AS (
    SELECT request_id, location, start_day + unnest(range(end_day - start_day + 1))::INT AS day
    FROM entries WHERE location <> ''
)
SELECT *, 'locationid=' || location || strftime(day, '/year=%Y/month=%m/location-') || location
          || strftime(day, '-%Y%m%d.csv.gz') AS file_path
FROM days
