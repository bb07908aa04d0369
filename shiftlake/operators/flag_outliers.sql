WITH s AS (
  SELECT AVG(CASE WHEN NOT isnan(temperature_c) THEN temperature_c END) AS m_temperature_c, STDDEV_SAMP(CASE WHEN NOT isnan(temperature_c) THEN temperature_c END) AS s_temperature_c,
    AVG(CASE WHEN NOT isnan(vibration_mm_s) THEN vibration_mm_s END) AS m_vibration_mm_s, STDDEV_SAMP(CASE WHEN NOT isnan(vibration_mm_s) THEN vibration_mm_s END) AS s_vibration_mm_s
  FROM line_readings
)
SELECT r.reading_seq, r.temperature_c, r.vibration_mm_s, (COALESCE(CASE WHEN s.s_temperature_c > 0 AND NOT isnan(r.temperature_c) THEN abs(r.temperature_c - s.m_temperature_c) / s.s_temperature_c > 3 END, false) OR COALESCE(CASE WHEN s.s_vibration_mm_s > 0 AND NOT isnan(r.vibration_mm_s) THEN abs(r.vibration_mm_s - s.m_vibration_mm_s) / s.s_vibration_mm_s > 3 END, false)) AS is_outlier
FROM line_readings r CROSS JOIN s
