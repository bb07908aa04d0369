SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, factory_id, line_id, shift,
  MIN(oee) AS min_oee,
  MAX(oee) AS max_oee
FROM line_readings
GROUP BY 1, 2, 3, 4
