SELECT operator_id, COUNT(*) AS readings
FROM line_readings
WHERE operator_id IS NOT NULL
  AND operator_id NOT IN (SELECT operator_id FROM operator_roster WHERE operator_id IS NOT NULL)
GROUP BY operator_id
