SELECT run_id, day_pos, hour_pos, datestamp, hour_text, raw_occupancy, alert_level
FROM {{sent_hours}}
