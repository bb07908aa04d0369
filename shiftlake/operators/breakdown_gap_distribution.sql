WITH latest AS (
  SELECT * FROM maintenance_log WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
), gaps AS (
  SELECT factory_id, line_id,
    epoch_us(start_time) - lag(epoch_us(start_time)) OVER (PARTITION BY factory_id, line_id ORDER BY start_time) AS gap
  FROM latest WHERE start_time IS NOT NULL AND lower(reason) LIKE '%unplanned%'
)
SELECT factory_id, line_id, COUNT(*) AS breakdowns,
  quantile_cont(gap / 3600000000.0, 0.5) AS median_gap_hours,
  quantile_cont(gap / 3600000000.0, 0.9) AS p90_gap_hours
FROM gaps GROUP BY factory_id, line_id
