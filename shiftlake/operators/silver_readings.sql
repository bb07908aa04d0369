SELECT *, COALESCE(availability, 0.0) * COALESCE(performance, 0.0) * COALESCE(quality, 0.0) AS oee_calculated,
  COALESCE(performance > 1.2, false) AS is_high_performance,
  CAST(timezone('UTC', "timestamp") AS DATE) AS date,
  CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour,
  CAST(dayofweek(timezone('UTC', "timestamp")) + 1 AS INTEGER) AS day_of_week
FROM (SELECT * FROM line_readings
WHERE "timestamp" IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY "timestamp", factory_id, line_id ORDER BY received_at DESC, reading_seq DESC) = 1)
