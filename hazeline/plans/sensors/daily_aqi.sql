-- uses: daily_means, aqi_bands
SELECT sensor_id, day, hours, mean_value, round_even(slope * (least(cut, cap) - c_lo) + aqi_lo, 0)::INT AS aqi, category
FROM (SELECT *, floor(10 * mean_value + 0.000001) / 10 AS cut FROM daily_means)
LEFT JOIN aqi_bands ON hours >= 18 AND cut > above AND cut <= c_hi
