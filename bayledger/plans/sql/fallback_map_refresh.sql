WITH sightings AS {{sightings}}, chosen AS (
    SELECT centre_id, run_id FROM sightings
    GROUP BY centre_id, run_id, captured_at
    HAVING count(DISTINCT car_park) FILTER (car_park <> 'D') = 5
    QUALIFY row_number() OVER (PARTITION BY centre_id ORDER BY captured_at DESC, run_id DESC) = 1
), refreshed AS (
    SELECT centre_id, region_id, car_park FROM sightings SEMI JOIN chosen USING (run_id)
    UNION ALL
    SELECT centre_id, region_id, car_park FROM fallback_regions ANTI JOIN chosen USING (centre_id)
)
SELECT centre_id, region_id, stale.car_park AS old_car_park, refreshed.car_park AS new_car_park,
       CASE WHEN old_car_park IS NULL THEN 'insert' WHEN new_car_park IS NULL THEN 'delete'
            WHEN old_car_park = new_car_park THEN 'keep' ELSE 'update' END AS action,
       run_id AS source_run_id
FROM fallback_regions AS stale FULL JOIN refreshed USING (centre_id, region_id)
LEFT JOIN chosen USING (centre_id)
