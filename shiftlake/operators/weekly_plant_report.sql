WITH kept AS (
  SELECT * FROM line_readings
  WHERE "timestamp" IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY "timestamp", factory_id, line_id ORDER BY received_at DESC, reading_seq DESC) = 1
), latest AS (
  SELECT * FROM maintenance_log WHERE event_id IS NOT NULL AND start_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
), rows AS (
  SELECT CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week_start, factory_id,
    produced_qty, scrap_qty, COALESCE(oee, 0) AS oee, NULL AS event_id, NULL AS downtime, NULL AS cost
  FROM kept
  UNION ALL
  SELECT CAST(date_trunc('week', timezone('UTC', start_time)) AS DATE), factory_id,
    NULL, NULL, NULL, event_id, COALESCE(downtime_min, 0), COALESCE(cost_eur, 0)
  FROM latest
)
SELECT week_start, factory_id,
  CAST(SUM(produced_qty) AS BIGINT) AS total_produced, CAST(SUM(scrap_qty) AS BIGINT) AS total_scrap, AVG(oee) AS avg_oee,
  CASE WHEN SUM(produced_qty) > 0 THEN SUM(scrap_qty) / SUM(produced_qty) ELSE 0.0 END AS scrap_rate,
  COUNT(event_id) AS maintenance_events, CAST(COALESCE(SUM(downtime), 0) AS BIGINT) AS total_downtime_min,
  COALESCE(SUM(cost), 0) AS total_maintenance_cost_eur
FROM rows GROUP BY GROUPING SETS ((week_start, factory_id), (week_start))
