SELECT reading_seq, oee, availability, performance, quality, COALESCE(availability, 0.0) * COALESCE(performance, 0.0) * COALESCE(quality, 0.0) AS oee_calculated FROM line_readings
