WITH latest AS (
  SELECT * FROM line_readings
  WHERE "timestamp" IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY "timestamp", factory_id, line_id ORDER BY received_at DESC, reading_seq DESC) = 1
), produced AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, factory_id, line_id,
    COUNT(*) AS readings,
    COUNT_IF(COALESCE(machine_state = 'Down', false)) AS down_readings
  FROM latest GROUP BY 1, 2, 3
), maintained AS (
  SELECT CAST(timezone('UTC', start_time) AS DATE) AS date, factory_id, line_id,
    COUNT(*) AS maintenance_events,
    CAST(SUM(COALESCE(downtime_min, 0)) AS BIGINT) AS maintenance_downtime_min
  FROM maintenance_log
  WHERE event_id IS NOT NULL AND start_time IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT COALESCE(p.date, m.date) AS date,
  COALESCE(p.factory_id, m.factory_id) AS factory_id,
  COALESCE(p.line_id, m.line_id) AS line_id,
  CAST(COALESCE(p.readings, 0) AS BIGINT) AS readings,
  CAST(COALESCE(p.down_readings, 0) AS BIGINT) AS down_readings,
  CAST(COALESCE(m.maintenance_events, 0) AS BIGINT) AS maintenance_events,
  CAST(COALESCE(m.maintenance_downtime_min, 0) AS BIGINT) AS maintenance_downtime_min
FROM produced p FULL OUTER JOIN maintained m
  ON p.date = m.date AND p.factory_id = m.factory_id AND p.line_id = m.line_id
