SELECT reading_seq, planned_qty, produced_qty, scrap_qty, defects_count,
  COALESCE(planned_qty < 0, false) OR COALESCE(produced_qty < 0, false)
  OR COALESCE(scrap_qty < 0, false) OR COALESCE(defects_count < 0, false) AS has_negative_qty
FROM line_readings
