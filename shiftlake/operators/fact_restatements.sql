WITH complete AS (
  SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM line_readings
  WHERE "timestamp" IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL
), final AS (
  SELECT * FROM complete QUALIFY row_number() OVER (
    PARTITION BY "timestamp", factory_id, line_id ORDER BY received_at DESC, reading_seq DESC) = 1
), published AS (
  SELECT * FROM complete WHERE timezone('UTC', received_at) < date + INTERVAL 30 HOUR
  QUALIFY row_number() OVER (
    PARTITION BY "timestamp", factory_id, line_id ORDER BY received_at DESC, reading_seq DESC) = 1
), final_shifts AS (
  SELECT f.date, f.factory_id, f.line_id, f.shift, SUM(f.produced_qty) AS produced, SUM(f.scrap_qty) AS scrap,
    AVG(COALESCE(f.oee, 0)) AS oee, COUNT(*) FILTER (WHERE p.reading_seq IS NULL) AS late,
    COUNT(*) FILTER (WHERE p.reading_seq <> f.reading_seq) AS corrected
  FROM final f LEFT JOIN published p USING ("timestamp", factory_id, line_id) GROUP BY ALL
), published_shifts AS (
  SELECT date, factory_id, line_id, shift, SUM(produced_qty) AS produced, SUM(scrap_qty) AS scrap, AVG(COALESCE(oee, 0)) AS oee
  FROM published GROUP BY ALL
)
SELECT COALESCE(f.date, p.date) AS date, COALESCE(f.factory_id, p.factory_id) AS factory_id,
  COALESCE(f.line_id, p.line_id) AS line_id, COALESCE(f.shift, p.shift) AS shift,
  CAST(p.produced AS BIGINT) AS published_produced, CAST(f.produced AS BIGINT) AS final_produced,
  CAST(p.scrap AS BIGINT) AS published_scrap, CAST(f.scrap AS BIGINT) AS final_scrap,
  p.oee AS published_avg_oee, f.oee AS final_avg_oee,
  COALESCE(f.late, 0) AS late_readings, COALESCE(f.corrected, 0) AS corrected_readings
FROM final_shifts f FULL JOIN published_shifts p
  ON f.date = p.date AND f.factory_id = p.factory_id AND f.line_id = p.line_id AND f.shift IS NOT DISTINCT FROM p.shift
