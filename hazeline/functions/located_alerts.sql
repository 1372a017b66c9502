-- Alerts of real sensors at a real position.
SELECT * FROM alerts
WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND NOT isnan(lat + lon) AND source IS DISTINCT FROM 'synthetic'
