SELECT CAST(ROUND(CAST(AVG(downtime_min) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_downtime_minutes_per_event FROM maintenance_log WHERE downtime_min >= 0
