-- The letter of each id's first match on each page.
SELECT run_id, region_id, centre_id, captured_at, retrieved_at,
       left(arg_min(region_name, pos), 1) AS car_park
FROM {{matches}}
GROUP BY ALL
