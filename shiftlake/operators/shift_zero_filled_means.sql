SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, factory_id, line_id, shift,
  AVG(COALESCE(oee, 0.0)) AS avg_oee,
  AVG(COALESCE(availability, 0.0) * COALESCE(performance, 0.0) * COALESCE(quality, 0.0)) AS avg_oee_calculated,
  AVG(COALESCE(temperature_c, 0.0)) AS avg_temperature_c,
  AVG(COALESCE(vibration_mm_s, 0.0)) AS avg_vibration_mm_s,
  AVG(COALESCE(pressure_bar, 0.0)) AS avg_pressure_bar
FROM line_readings
GROUP BY 1, 2, 3, 4
