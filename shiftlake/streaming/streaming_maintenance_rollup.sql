SELECT CAST(timezone('UTC', start_time) AS DATE) AS date, factory_id, line_id,
  CAST(SUM(COALESCE(downtime_min, 0)) AS BIGINT) AS total_downtime_min,
  COUNT(*) AS maintenance_events,
  SUM(COALESCE(cost_eur, 0.0)) AS total_maintenance_cost_eur
FROM (SELECT * FROM maintenance_log
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1)
GROUP BY 1, 2, 3
