SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, factory_id, line_id,
  COUNT(*) AS rows,
  COUNT(*) - COUNT(DISTINCT "timestamp") AS duplicate_rows,
  COUNT_IF(COALESCE(performance > 1.2, false)) AS high_performance_rows,
  COUNT_IF(oee IS NOT NULL AND COALESCE(abs(oee - (COALESCE(availability, 0.0) * COALESCE(performance, 0.0) * COALESCE(quality, 0.0))) > 0.01, false)) AS oee_mismatch_rows,
  COUNT_IF(COALESCE(planned_qty < 0, false) OR COALESCE(produced_qty < 0, false)
           OR COALESCE(scrap_qty < 0, false) OR COALESCE(defects_count < 0, false)) AS negative_qty_rows,
  COUNT_IF(oee IS NULL) AS null_oee_rows
FROM line_readings
WHERE "timestamp" IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL
GROUP BY 1, 2, 3
