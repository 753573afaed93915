SELECT run_id, day_pos, hour_pos, hour_text, hour FROM {{sent_hours}}
