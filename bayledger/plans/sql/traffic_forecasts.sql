SELECT * EXCLUDE (hour_text, raw_occupancy) FROM {{sent_hours}}
