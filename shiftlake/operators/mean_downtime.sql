SELECT CAST(ROUND(CAST(AVG(downtime_min) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_downtime_minutes FROM maintenance_log WHERE cost_eur >= 0 AND downtime_min >= 0
