SELECT reading_seq, "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS date,
  CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour,
  CAST(dayofweek(timezone('UTC', "timestamp")) + 1 AS INTEGER) AS day_of_week
FROM line_readings
