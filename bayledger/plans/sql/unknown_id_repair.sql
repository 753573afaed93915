SELECT e.run_id, e.pos, e.centre_id, e.region_id, coalesce(s.car_park, '?') AS car_park,
       s.run_id AS source_run_id
FROM (SELECT * FROM {{snapshots}} WHERE car_park = '?') AS e
LEFT JOIN {{sightings}} AS s ON s.centre_id = e.centre_id AND s.region_id = e.region_id
 AND abs(epoch_us(s.captured_at) - epoch_us(e.captured_at)) <= 86400000000
QUALIFY row_number() OVER (
    PARTITION BY e.run_id, e.pos
    ORDER BY abs(epoch_us(s.captured_at) - epoch_us(e.captured_at)), s.run_id) = 1
