SELECT CAST(SUM(downtime_min) AS BIGINT) AS total_downtime_minutes FROM maintenance_log WHERE downtime_min >= 0
