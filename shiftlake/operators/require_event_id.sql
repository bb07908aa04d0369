SELECT * FROM maintenance_log WHERE event_id IS NOT NULL
