SELECT CAST(ROUND(CAST(SUM(cost_eur) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS total_maintenance_cost_eur FROM maintenance_log WHERE cost_eur >= 0
