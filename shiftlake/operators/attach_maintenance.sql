WITH g AS (
  SELECT DISTINCT CAST(timezone('UTC', "timestamp") AS DATE) AS date, factory_id, line_id, shift FROM line_readings
), m AS (
  SELECT CAST(timezone('UTC', start_time) AS DATE) AS date, factory_id, line_id,
    CAST(SUM(COALESCE(downtime_min, 0)) AS BIGINT) AS total_downtime_min,
    COUNT(event_id) AS maintenance_events,
    SUM(COALESCE(cost_eur, 0.0)) AS total_maintenance_cost_eur
  FROM maintenance_log GROUP BY 1, 2, 3
)
SELECT g.date, g.factory_id, g.line_id, g.shift,
  COALESCE(m.total_downtime_min, 0) AS total_downtime_min,
  CAST(COALESCE(m.maintenance_events, 0) AS BIGINT) AS maintenance_events,
  COALESCE(m.total_maintenance_cost_eur, 0.0) AS total_maintenance_cost_eur
FROM g LEFT JOIN m ON g.date = m.date AND g.factory_id = m.factory_id AND g.line_id = m.line_id
