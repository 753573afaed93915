SELECT run_id, region_id, centre_id, car_park FROM {{sightings}}
