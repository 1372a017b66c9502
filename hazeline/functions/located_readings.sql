-- Usable readings at a real position.
-- uses: usable_readings
SELECT * FROM usable_readings WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND NOT isnan(lat + lon)
