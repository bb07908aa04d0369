SELECT
  CAST(ROUND(CAST(SUM(cost_eur) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS total_maintenance_cost_eur,
  CAST(SUM(downtime_min) AS BIGINT) AS total_downtime_minutes,
  COUNT(event_id) AS total_maintenance_events,
  COUNT_IF(COALESCE(lower(reason) LIKE '%unplanned%', false)) AS unplanned_breakdowns,
  CAST(ROUND(CAST(AVG(downtime_min) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_downtime_minutes,
  CAST(MEDIAN(downtime_min) AS DOUBLE) AS median_downtime_minutes,
  CAST(ROUND(CAST(STDDEV_SAMP(downtime_min) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS downtime_stddev_minutes
FROM maintenance_log WHERE cost_eur >= 0 AND downtime_min >= 0
