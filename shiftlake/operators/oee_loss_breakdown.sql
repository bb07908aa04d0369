WITH kept AS (
  SELECT * FROM line_readings
  WHERE "timestamp" IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY "timestamp", factory_id, line_id ORDER BY received_at DESC, reading_seq DESC) = 1
), factors AS (
  SELECT factory_id, line_id, availability AS a, performance AS p, quality AS q,
    COALESCE(isnan(availability), true) OR COALESCE(isnan(performance), true) OR COALESCE(isnan(quality), true) AS gap
  FROM kept
)
SELECT factory_id, line_id, COUNT(*) AS readings,
  AVG(CASE WHEN gap THEN 0 ELSE a * p * q END) AS calculated_oee,
  AVG(CASE WHEN gap THEN 0 ELSE 1 - a END) AS availability_loss,
  AVG(CASE WHEN gap THEN 0 ELSE a * (1 - p) END) AS performance_loss,
  AVG(CASE WHEN gap THEN 0 ELSE a * p * (1 - q) END) AS quality_loss,
  AVG(CASE WHEN gap THEN 1.0 ELSE 0.0 END) AS missing_data_loss
FROM factors GROUP BY factory_id, line_id
