WITH kept AS (
  SELECT * FROM line_readings
  WHERE "timestamp" IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY "timestamp", factory_id, line_id ORDER BY received_at DESC, reading_seq DESC) = 1
), orders AS (
  SELECT order_id,
    arg_max(product_id, ("timestamp", reading_seq)) FILTER (WHERE product_id IS NOT NULL) AS product_id,
    arg_max(workorder_status, ("timestamp", reading_seq)) FILTER (WHERE workorder_status IS NOT NULL) AS workorder_status,
    MIN("timestamp") AS first_reading_at, MAX("timestamp") AS last_reading_at,
    CAST(SUM(planned_qty) AS BIGINT) AS total_planned, CAST(SUM(produced_qty) AS BIGINT) AS total_produced,
    CAST(SUM(scrap_qty) AS BIGINT) AS total_scrap, SUM(energy_kwh) AS total_energy_kwh
  FROM kept WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT *, CASE WHEN total_planned > 0 THEN (total_produced - total_scrap) / total_planned END AS fulfilment FROM orders
