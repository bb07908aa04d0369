SELECT * FROM operator_roster
WHERE operator_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY operator_id ORDER BY updated_at DESC) = 1
