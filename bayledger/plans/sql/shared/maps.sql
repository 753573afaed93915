-- The map that each run uses.
WITH sightings AS {{sightings}}
SELECT run_id, region_id, centre_id, car_park, false AS used_fallback FROM sightings
UNION ALL
SELECT run_id, region_id, centre_id, car_park, true
FROM captures ANTI JOIN sightings USING (run_id, centre_id) JOIN fallback_regions USING (centre_id)
