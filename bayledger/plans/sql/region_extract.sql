SELECT run_id, pos, centre_id, region_id, region_name FROM {{matches}}
