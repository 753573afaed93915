SELECT run_id, pos, centre_id, region_id FROM {{snapshots}} WHERE car_park = '?'
