SELECT r.reading_seq, r.factory_id, r.line_id, r.operator_id, o.name, o.skill_level, o.team, o.hourly_rate_eur
FROM line_readings r LEFT JOIN operator_roster o ON r.operator_id = o.operator_id
