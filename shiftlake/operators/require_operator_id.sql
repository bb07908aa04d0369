SELECT * FROM operator_roster WHERE operator_id IS NOT NULL
