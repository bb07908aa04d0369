SELECT *, COALESCE(end_time < start_time, false) AS is_invalid_interval,
  COALESCE(cost_eur >= 0 AND downtime_min >= 0, false) AS has_valid_measures
FROM (SELECT * FROM maintenance_log
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1)
