WITH kept AS (
  SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM line_readings
  WHERE "timestamp" IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY "timestamp", factory_id, line_id ORDER BY received_at DESC, reading_seq DESC) = 1
), last AS (
  SELECT * FROM kept
  QUALIFY row_number() OVER (PARTITION BY factory_id, line_id ORDER BY "timestamp" DESC) = 1
)
SELECT l.factory_id, l.line_id, l."timestamp" AS last_reading_at, l.machine_state, l.order_id,
  (SELECT MIN(k."timestamp") FROM kept k WHERE k.factory_id = l.factory_id AND k.line_id = l.line_id
    AND k."timestamp" > COALESCE((SELECT MAX(o."timestamp") FROM kept o WHERE o.factory_id = l.factory_id
      AND o.line_id = l.line_id AND o.machine_state IS DISTINCT FROM l.machine_state), TIMESTAMPTZ '1900-01-01')) AS state_since,
  (SELECT CAST(SUM(k.produced_qty) AS BIGINT) FROM kept k
    WHERE k.factory_id = l.factory_id AND k.line_id = l.line_id AND k.date = l.date) AS produced_today
FROM last l
