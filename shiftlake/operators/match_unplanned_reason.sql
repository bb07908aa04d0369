SELECT * FROM maintenance_log WHERE lower(reason) LIKE '%unplanned%'
