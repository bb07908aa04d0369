SELECT COUNT(event_id) AS total_maintenance_events FROM maintenance_log WHERE cost_eur >= 0 AND downtime_min >= 0
