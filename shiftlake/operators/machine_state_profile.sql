WITH latest AS (
  SELECT * FROM line_readings
  WHERE "timestamp" IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY "timestamp", factory_id, line_id ORDER BY received_at DESC, reading_seq DESC) = 1
), per_state AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, factory_id, line_id, machine_state,
    COUNT(*) AS readings
  FROM latest GROUP BY 1, 2, 3, 4
)
SELECT *, CAST(readings AS DOUBLE) / SUM(readings) OVER (PARTITION BY date, factory_id, line_id) AS share_of_day
FROM per_state
