SELECT COUNT(*) AS total_maintenance_events FROM maintenance_log
