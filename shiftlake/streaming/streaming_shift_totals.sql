SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, factory_id, line_id, shift,
  COUNT(*) AS readings,
  CAST(SUM(produced_qty) AS BIGINT) AS total_produced,
  CAST(SUM(scrap_qty) AS BIGINT) AS total_scrap,
  CAST(SUM(defects_count) AS BIGINT) AS total_defects
FROM (SELECT * FROM line_readings
WHERE "timestamp" IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY "timestamp", factory_id, line_id ORDER BY received_at DESC, reading_seq DESC) = 1)
GROUP BY 1, 2, 3, 4
