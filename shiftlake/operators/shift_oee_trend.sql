WITH kept AS (
  SELECT * FROM line_readings
  WHERE "timestamp" IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY "timestamp", factory_id, line_id ORDER BY received_at DESC, reading_seq DESC) = 1
), shifts AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, factory_id, line_id, shift, AVG(COALESCE(oee, 0)) AS avg_oee
  FROM kept GROUP BY ALL
)
SELECT s.date, s.factory_id, s.line_id, s.shift, ANY_VALUE(s.avg_oee) AS avg_oee, AVG(b.avg_oee) AS baseline_oee,
  CASE WHEN AVG(b.avg_oee) <> 0 THEN ANY_VALUE(s.avg_oee) / AVG(b.avg_oee) END AS oee_index
FROM shifts s LEFT JOIN shifts b ON b.factory_id = s.factory_id AND b.line_id = s.line_id
  AND b.shift IS NOT DISTINCT FROM s.shift AND b.date BETWEEN s.date - 7 AND s.date - 1
GROUP BY s.date, s.factory_id, s.line_id, s.shift
