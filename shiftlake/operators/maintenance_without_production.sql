WITH e AS (
  SELECT CAST(timezone('UTC', start_time) AS DATE) AS date, factory_id, line_id,
    COUNT(*) AS maintenance_events,
    CAST(SUM(COALESCE(downtime_min, 0)) AS BIGINT) AS total_downtime_min,
    SUM(COALESCE(cost_eur, 0.0)) AS total_maintenance_cost_eur
  FROM maintenance_log WHERE event_id IS NOT NULL AND start_time IS NOT NULL
  GROUP BY 1, 2, 3
), p AS (
  SELECT DISTINCT CAST(timezone('UTC', "timestamp") AS DATE) AS date, factory_id, line_id FROM line_readings WHERE "timestamp" IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL
)
SELECT e.* FROM e
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.date = e.date AND p.factory_id = e.factory_id AND p.line_id = e.line_id)
