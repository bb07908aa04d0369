SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, factory_id, line_id, shift,
  CAST(SUM(produced_qty) AS BIGINT) AS total_produced,
  CAST(SUM(scrap_qty) AS BIGINT) AS total_scrap,
  CAST(SUM(defects_count) AS BIGINT) AS total_defects
FROM line_readings
GROUP BY 1, 2, 3, 4
