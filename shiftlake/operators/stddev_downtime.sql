SELECT CAST(ROUND(CAST(STDDEV_SAMP(downtime_min) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS downtime_stddev_minutes FROM maintenance_log WHERE cost_eur >= 0 AND downtime_min >= 0
