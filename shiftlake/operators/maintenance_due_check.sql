-- For the report date 2026-03-30.
WITH latest AS (
  SELECT * FROM maintenance_log WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
), planned AS (
  SELECT DISTINCT factory_id, line_id, start_time FROM latest
  WHERE start_time IS NOT NULL AND reason IS NOT NULL AND lower(reason) NOT LIKE '%unplanned%'
), due AS (
  SELECT e.event_id, e.factory_id, e.line_id, e.next_due_date, MIN(p.start_time) AS next_planned_at
  FROM latest e LEFT JOIN planned p ON p.factory_id = e.factory_id AND p.line_id = e.line_id AND p.start_time > e.start_time
  WHERE e.start_time IS NOT NULL AND e.next_due_date IS NOT NULL
  GROUP BY ALL
), dated AS (SELECT *, CAST(timezone('UTC', next_planned_at) AS DATE) AS came FROM due)
SELECT event_id, factory_id, line_id, next_due_date, next_planned_at,
  CASE WHEN came <= next_due_date THEN 'on time' WHEN came > next_due_date THEN 'late'
       WHEN next_due_date < DATE '2026-03-30' THEN 'overdue' ELSE 'open' END AS status,
  greatest(0, COALESCE(came, DATE '2026-03-30') - next_due_date) AS days_late
FROM dated
