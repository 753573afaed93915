-- Entries with their letters.
SELECT entries.*, coalesce(maps.car_park, '?') AS car_park
FROM {{entries}} AS entries LEFT JOIN {{maps}} AS maps USING (run_id, centre_id, region_id)
