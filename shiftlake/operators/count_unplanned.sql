SELECT COUNT_IF(COALESCE(lower(reason) LIKE '%unplanned%', false)) AS unplanned_breakdowns FROM maintenance_log WHERE cost_eur >= 0 AND downtime_min >= 0
