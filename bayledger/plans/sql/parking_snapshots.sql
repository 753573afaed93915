SELECT run_id, pos, centre_id, retrieved_at, car_park, occupied, vacant, total_occupied,
       total_vacant
FROM {{snapshots}}
