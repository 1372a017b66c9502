-- uses: live_ingest, aqi_bands
WITH graded AS (
    SELECT *, round_even(slope * (least(abs(value), cap) - c_lo) + aqi_lo, 0)::INT AS aqi
    FROM live_ingest JOIN aqi_bands ON value > above AND value <= c_hi
    WHERE source IN ('openaq', 'airnow') AND lon BETWEEN -125 AND -66 AND lat BETWEEN 24 AND 50
)
SELECT sensor_id, source, value, lat, lon, ts, aqi, category,
       count(DISTINCT aqi) FILTER (aqi >= 101) OVER (PARTITION BY sensor_id) AS alerts
FROM graded QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, response_id DESC, record_no DESC) = 1
