WITH kept AS (
  SELECT * FROM line_readings
  WHERE "timestamp" IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY "timestamp", factory_id, line_id ORDER BY received_at DESC, reading_seq DESC) = 1
), ordered AS (
  SELECT factory_id, line_id, "timestamp" AS seen_at, machine_state, downtime_reason,
    lead("timestamp") OVER line AS next_at,
    -- Running readings up to this one: the same number throughout a stoppage.
    count(*) FILTER (WHERE machine_state = 'Running') OVER line AS ran
  FROM kept WHERE machine_state IS NOT NULL
  WINDOW line AS (PARTITION BY factory_id, line_id ORDER BY "timestamp")
)
SELECT factory_id, line_id, min(seen_at) AS stopped_at, arg_max_null(next_at, seen_at) AS resumed_at,
  (epoch_us(arg_max_null(next_at, seen_at)) - epoch_us(min(seen_at))) / 60000000.0 AS duration_min,
  count(*) AS readings, count(*) FILTER (WHERE machine_state = 'Down') AS down_readings,
  arg_min(downtime_reason, seen_at) FILTER (WHERE downtime_reason IS NOT NULL) AS downtime_reason
FROM ordered WHERE machine_state <> 'Running'
GROUP BY factory_id, line_id, ran
