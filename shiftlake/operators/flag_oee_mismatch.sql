SELECT reading_seq, oee, COALESCE(availability, 0.0) * COALESCE(performance, 0.0) * COALESCE(quality, 0.0) AS oee_calculated,
  COALESCE(abs(oee - (COALESCE(availability, 0.0) * COALESCE(performance, 0.0) * COALESCE(quality, 0.0))) > 0.01, false) AS is_oee_mismatch
FROM line_readings
