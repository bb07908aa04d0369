SELECT factory_id, line_id,
  COUNT(*) AS rows,
  COUNT_IF(event_id IS NULL) AS null_event_id_rows,
  COUNT(event_id) - COUNT(DISTINCT event_id) AS repeated_id_rows,
  COUNT_IF(COALESCE(end_time < start_time, false)) AS invalid_interval_rows,
  COUNT_IF(COALESCE(downtime_min < 0, false)) AS negative_downtime_rows,
  COUNT_IF(downtime_min IS NULL) AS null_downtime_rows,
  COUNT_IF(COALESCE(cost_eur < 0, false)) AS negative_cost_rows,
  COUNT_IF(cost_eur IS NULL) AS null_cost_rows
FROM maintenance_log
GROUP BY factory_id, line_id
