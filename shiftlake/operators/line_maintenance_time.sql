WITH latest AS (
  SELECT * FROM maintenance_log WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
), days AS (
  SELECT event_id, factory_id, line_id, timezone('UTC', start_time) AS s, timezone('UTC', end_time) AS e,
    unnest(generate_series(date_trunc('day', timezone('UTC', start_time)), timezone('UTC', end_time), INTERVAL 1 DAY)) AS day
  FROM latest WHERE end_time > start_time
), covered AS (
  SELECT CAST(day AS DATE) AS date, factory_id, line_id, greatest(s, day) AS s, least(e, day + INTERVAL 1 DAY) AS e
  FROM days WHERE e > day
), joined AS (
  SELECT *, max(e) OVER (PARTITION BY date, factory_id, line_id ORDER BY s, e
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until FROM covered
)
SELECT date, factory_id, line_id, COUNT(*) AS events, SUM(epoch_us(e) - epoch_us(s)) / 60000000.0 AS summed_min,
  SUM(greatest(0, epoch_us(e) - greatest(epoch_us(s), COALESCE(epoch_us(busy_until), epoch_us(s))))) / 60000000.0 AS maintenance_min
FROM joined GROUP BY date, factory_id, line_id
