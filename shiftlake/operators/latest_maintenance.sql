SELECT * FROM maintenance_log
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
