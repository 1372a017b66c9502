-- uses: wanted_files, archive_lines
SELECT request_id, 'openaq_archive' AS source, if(names_location, location_id, location) AS sensor_id,
       'pm25' AS pollutant, value, 'ug/m3' AS unit, lat, lon, ts
FROM wanted_files JOIN archive_lines USING (file_path) WHERE verdict = 'kept'
