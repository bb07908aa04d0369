SELECT event_id, start_time, end_time, COALESCE(end_time < start_time, false) AS is_invalid_interval FROM maintenance_log
