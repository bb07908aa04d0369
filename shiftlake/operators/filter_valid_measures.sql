SELECT * FROM maintenance_log WHERE cost_eur >= 0 AND downtime_min >= 0
