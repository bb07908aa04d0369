WITH kept AS (
  SELECT * FROM line_readings
  WHERE "timestamp" IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY "timestamp", factory_id, line_id ORDER BY received_at DESC, reading_seq DESC) = 1
), days AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, factory_id, line_id,
    SUM(energy_kwh) AS energy_kwh, CAST(SUM(produced_qty - scrap_qty) AS BIGINT) AS good_units
  FROM kept WHERE NOT isnan(energy_kwh) AND produced_qty >= 0 AND scrap_qty >= 0
  GROUP BY ALL
), figures AS (
  SELECT *, CASE WHEN good_units > 0 THEN energy_kwh / good_units END AS kwh_per_unit FROM days
), usual AS (
  SELECT factory_id, line_id, median(kwh_per_unit) AS usual_kwh_per_unit FROM figures GROUP BY ALL
)
SELECT f.date, factory_id, line_id, f.energy_kwh, f.good_units, f.kwh_per_unit, u.usual_kwh_per_unit,
  f.energy_kwh - CASE WHEN f.good_units > 0 THEN f.good_units ELSE 0 END * u.usual_kwh_per_unit AS excess_kwh
FROM figures f JOIN usual u USING (factory_id, line_id)
