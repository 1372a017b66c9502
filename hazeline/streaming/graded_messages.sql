-- Decoded messages, with a grade on those that hold a PM2.5 value from 0 up.
-- uses: decoded_messages, aqi_bands
SELECT m.*, round_even(slope * (least(abs(value), cap) - c_lo) + aqi_lo, 0) AS aqi, category
FROM decoded_messages m LEFT JOIN aqi_bands ON pollutant = 'pm25' AND value >= 0 AND value > above AND value <= c_hi
