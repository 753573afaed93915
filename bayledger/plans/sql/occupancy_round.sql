SELECT run_id, day_pos, hour_pos, raw_occupancy, occupancy FROM {{sent_hours}}
