SELECT CAST(MEDIAN(downtime_min) AS DOUBLE) AS median_downtime_minutes FROM maintenance_log WHERE cost_eur >= 0 AND downtime_min >= 0
