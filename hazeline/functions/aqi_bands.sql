-- The scale without gaps. A value from 0 up lies in the one band with value > above AND value <= c_hi, where its AQI is
-- round_even(slope * (least(abs(value), cap) - c_lo) + aqi_lo, 0). NaN sorts above every number.
SELECT coalesce(lag(c_hi) OVER (ORDER BY c_hi), -1) AS above, c_lo, c_hi, c_hi AS cap,
       (aqi_hi - aqi_lo) / (c_hi - c_lo) AS slope, aqi_lo, category, color
FROM aqi_breakpoints
UNION ALL
SELECT max(c_hi), 0, 'NaN'::DOUBLE, 0, 0, 500, 'Hazardous', arg_max(color, c_hi) FROM aqi_breakpoints
