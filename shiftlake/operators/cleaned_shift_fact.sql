WITH r AS (
  SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM (SELECT * FROM line_readings
WHERE "timestamp" IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY "timestamp", factory_id, line_id ORDER BY received_at DESC, reading_seq DESC) = 1)
),
s AS (
  SELECT date, factory_id, line_id, shift,
    CAST(SUM(produced_qty) AS BIGINT) AS total_produced,
    CAST(SUM(scrap_qty) AS BIGINT) AS total_scrap,
    CAST(SUM(defects_count) AS BIGINT) AS total_defects,
    AVG(COALESCE(oee, 0.0)) AS avg_oee,
    AVG(COALESCE(availability, 0.0) * COALESCE(performance, 0.0) * COALESCE(quality, 0.0)) AS avg_oee_calculated,
    MIN(oee) AS min_oee,
    MAX(oee) AS max_oee,
    AVG(COALESCE(temperature_c, 0.0)) AS avg_temperature_c,
    AVG(COALESCE(vibration_mm_s, 0.0)) AS avg_vibration_mm_s,
    AVG(COALESCE(pressure_bar, 0.0)) AS avg_pressure_bar
  FROM r GROUP BY date, factory_id, line_id, shift
),
m AS (
  SELECT CAST(timezone('UTC', start_time) AS DATE) AS date, factory_id, line_id,
    CAST(SUM(COALESCE(downtime_min, 0)) AS BIGINT) AS total_downtime_min,
    COUNT(event_id) AS maintenance_events,
    SUM(COALESCE(cost_eur, 0.0)) AS total_maintenance_cost_eur
  FROM maintenance_log WHERE event_id IS NOT NULL
  GROUP BY 1, 2, 3
),
j AS (
  SELECT s.*,
    COALESCE(m.total_downtime_min, 0) AS total_downtime_min,
    CAST(COALESCE(m.maintenance_events, 0) AS BIGINT) AS maintenance_events,
    COALESCE(m.total_maintenance_cost_eur, 0.0) AS total_maintenance_cost_eur,
    CASE WHEN s.total_produced > 0 THEN CAST(s.total_scrap AS DOUBLE) / s.total_produced ELSE 0.0 END AS scrap_rate
  FROM s LEFT JOIN m ON s.date = m.date AND s.factory_id = m.factory_id AND s.line_id = m.line_id
)
SELECT date, factory_id, line_id, shift, total_produced, total_scrap, total_defects,
  avg_oee, avg_oee_calculated, min_oee, max_oee, avg_temperature_c, avg_vibration_mm_s,
  avg_pressure_bar, total_downtime_min, maintenance_events, total_maintenance_cost_eur,
  scrap_rate, avg_oee * (1 - scrap_rate) AS efficiency_score
FROM j
