WITH kept AS (
  SELECT * FROM line_readings
  WHERE "timestamp" IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY "timestamp", factory_id, line_id ORDER BY received_at DESC, reading_seq DESC) = 1
), types AS (
  SELECT product_id, defect_type, CAST(SUM(defects_count) AS BIGINT) AS defects FROM kept WHERE defects_count > 0 GROUP BY ALL
)
SELECT product_id, defect_type, defects,
  row_number() OVER ranked AS defect_rank,
  defects / SUM(defects) OVER (PARTITION BY product_id) AS share,
  SUM(defects) OVER ranked / SUM(defects) OVER (PARTITION BY product_id) AS cumulative_share
FROM types
WINDOW ranked AS (PARTITION BY product_id ORDER BY defects DESC, defect_type ASC NULLS LAST ROWS UNBOUNDED PRECEDING)
