SELECT COUNT_IF(COALESCE(reason = 'Unplanned Breakdown', false)) AS unplanned_breakdowns FROM maintenance_log
