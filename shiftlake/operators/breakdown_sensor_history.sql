WITH kept AS (
  SELECT * FROM line_readings
  WHERE "timestamp" IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY "timestamp", factory_id, line_id ORDER BY received_at DESC, reading_seq DESC) = 1
), usual AS (
  SELECT factory_id, line_id, AVG(vibration_mm_s) AS v, AVG(temperature_c) AS t FROM kept GROUP BY ALL
), latest AS (
  SELECT * FROM maintenance_log WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
), breakdowns AS (
  SELECT * FROM latest WHERE start_time IS NOT NULL AND lower(reason) LIKE '%unplanned%'
)
SELECT b.event_id, b.factory_id, b.line_id, b.start_time,
  COUNT(k."timestamp") AS readings_before,
  AVG(k.vibration_mm_s) AS avg_vibration_mm_s, MAX(k.vibration_mm_s) AS max_vibration_mm_s,
  AVG(k.temperature_c) AS avg_temperature_c, MAX(k.temperature_c) AS max_temperature_c,
  ANY_VALUE(u.v) AS usual_vibration_mm_s, ANY_VALUE(u.t) AS usual_temperature_c
FROM breakdowns b
LEFT JOIN kept k ON k.factory_id = b.factory_id AND k.line_id = b.line_id
  AND k."timestamp" >= b.start_time - INTERVAL 24 HOUR AND k."timestamp" < b.start_time
LEFT JOIN usual u ON u.factory_id = b.factory_id AND u.line_id = b.line_id
GROUP BY b.event_id, b.factory_id, b.line_id, b.start_time
