SELECT run_id, pos, centre_id, region_id, car_park FROM {{snapshots}}
