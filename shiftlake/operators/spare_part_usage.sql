WITH latest AS (
  SELECT * FROM maintenance_log WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
), listed AS (
  SELECT event_id, factory_id, trim(unnest(string_split(parts_used, ','))) AS part_id, reason, start_time FROM latest
)
SELECT factory_id, part_id, COUNT(*) AS units_used, COUNT(DISTINCT event_id) AS events,
  COUNT(DISTINCT event_id) FILTER (WHERE lower(reason) LIKE '%unplanned%') AS unplanned_events,
  CAST(timezone('UTC', MAX(start_time)) AS DATE) AS last_used
FROM listed WHERE part_id <> '' GROUP BY factory_id, part_id
