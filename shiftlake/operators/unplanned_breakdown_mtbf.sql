WITH latest AS (
  SELECT * FROM maintenance_log
  WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
), per_line AS (
  SELECT factory_id, line_id,
    COUNT(*) AS unplanned_breakdowns,
    MIN(start_time) AS first_breakdown,
    MAX(start_time) AS last_breakdown
  FROM latest
  WHERE COALESCE(lower(reason) LIKE '%unplanned%', false) AND start_time IS NOT NULL
  GROUP BY factory_id, line_id
)
SELECT *,
  CASE WHEN unplanned_breakdowns > 1
       THEN (epoch_us(last_breakdown) - epoch_us(first_breakdown)) / 3600000000.0 / (unplanned_breakdowns - 1)
  END AS mean_hours_between
FROM per_line
