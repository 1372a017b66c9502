-- PM2.5 readings with their grade, which is null for null and negative values.
-- uses: aqi_bands
SELECT r.*, round_even(slope * (least(abs(value), cap) - c_lo) + aqi_lo, 0)::INT AS aqi, category, color
FROM readings r LEFT JOIN aqi_bands ON if(isnan(value), isnan(c_hi), value >= 0 AND value > above AND value <= c_hi)
WHERE pollutant = 'pm25'
