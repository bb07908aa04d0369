SELECT reading_seq, performance, COALESCE(performance > 1.2, false) AS is_high_performance FROM line_readings
