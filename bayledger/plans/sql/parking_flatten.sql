SELECT run_id, pos, region_id, occupied, vacant, total_occupied, total_vacant FROM {{entries}}
