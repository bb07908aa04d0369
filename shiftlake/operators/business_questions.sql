SELECT
  CAST(ROUND(CAST(SUM(cost_eur) FILTER (WHERE cost_eur >= 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS total_maintenance_cost_eur,
  CAST(SUM(downtime_min) FILTER (WHERE downtime_min >= 0) AS BIGINT) AS total_downtime_minutes,
  COUNT(*) AS total_maintenance_events,
  COUNT_IF(COALESCE(reason = 'Unplanned Breakdown', false)) AS unplanned_breakdowns,
  CAST(ROUND(CAST(AVG(downtime_min) FILTER (WHERE downtime_min >= 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_downtime_minutes_per_event
FROM maintenance_log
