SELECT CAST(timezone('UTC', start_time) AS DATE) AS date, factory_id, line_id,
  CASE WHEN hour(timezone('UTC', start_time)) BETWEEN 6 AND 13 THEN 'Shift-1'
       WHEN hour(timezone('UTC', start_time)) BETWEEN 14 AND 21 THEN 'Shift-2'
       ELSE 'Shift-3' END AS shift,
  CAST(SUM(COALESCE(downtime_min, 0)) AS BIGINT) AS total_downtime_min,
  COUNT(*) AS maintenance_events,
  SUM(COALESCE(cost_eur, 0.0)) AS total_maintenance_cost_eur
FROM maintenance_log
WHERE event_id IS NOT NULL AND start_time IS NOT NULL
GROUP BY 1, 2, 3, 4
