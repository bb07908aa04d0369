SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, factory_id, line_id, shift,
  AVG(oee) AS avg_oee,
  AVG(CASE WHEN availability IS NOT NULL AND performance IS NOT NULL AND quality IS NOT NULL
      THEN availability * performance * quality END) AS avg_oee_calculated,
  AVG(temperature_c) AS avg_temperature_c,
  AVG(vibration_mm_s) AS avg_vibration_mm_s,
  AVG(pressure_bar) AS avg_pressure_bar
FROM line_readings
GROUP BY 1, 2, 3, 4
