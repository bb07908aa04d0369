WITH g AS (
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, factory_id, line_id, shift,
  CAST(SUM(produced_qty) AS BIGINT) AS total_produced,
  CAST(SUM(scrap_qty) AS BIGINT) AS total_scrap,
  AVG(COALESCE(oee, 0.0)) AS avg_oee
FROM line_readings
GROUP BY 1, 2, 3, 4
), k AS (
  SELECT *, CASE WHEN total_produced > 0 THEN CAST(total_scrap AS DOUBLE) / total_produced ELSE 0.0 END AS scrap_rate FROM g
)
SELECT *, avg_oee * (1 - scrap_rate) AS efficiency_score FROM k
