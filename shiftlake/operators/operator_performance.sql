WITH latest AS (
  SELECT * FROM line_readings
  WHERE "timestamp" IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY "timestamp", factory_id, line_id ORDER BY received_at DESC, reading_seq DESC) = 1
), per_operator AS (
  SELECT operator_id,
    COUNT(*) AS readings,
    CAST(SUM(produced_qty) AS BIGINT) AS total_produced,
    CAST(SUM(scrap_qty) AS BIGINT) AS total_scrap,
    AVG(oee) AS avg_oee,
    COUNT_IF(COALESCE(performance > 1.2, false)) AS high_performance_rows
  FROM latest WHERE operator_id IS NOT NULL
  GROUP BY operator_id
), people AS (
  SELECT operator_id, name, team, skill_level FROM operator_roster
  WHERE operator_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY operator_id ORDER BY updated_at DESC) = 1
)
SELECT p.operator_id, o.name, o.team, o.skill_level, p.readings, p.total_produced, p.total_scrap,
  CASE WHEN p.total_produced > 0 THEN CAST(p.total_scrap AS DOUBLE) / p.total_produced ELSE 0.0 END AS scrap_rate,
  p.avg_oee, p.high_performance_rows
FROM per_operator p LEFT JOIN people o ON p.operator_id = o.operator_id
