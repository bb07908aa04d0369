SELECT CAST(timezone('UTC', start_time) AS DATE) AS date, factory_id, line_id,
  CAST(SUM(COALESCE(downtime_min, 0)) AS BIGINT) AS total_downtime_min,
  COUNT(event_id) AS maintenance_events,
  SUM(COALESCE(cost_eur, 0.0)) AS total_maintenance_cost_eur
FROM maintenance_log
GROUP BY 1, 2, 3
