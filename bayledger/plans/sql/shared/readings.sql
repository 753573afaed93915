-- The one usable row of each car park and second.
SELECT centre_id, car_park, retrieved_at, occupied, vacant, occupied + vacant AS capacity,
       occupied / (occupied + vacant) AS fill,
       count(*) OVER (PARTITION BY centre_id, car_park, retrieved_at) AS n_source_rows
FROM parking_history
WHERE car_park <> '?' AND occupied >= 0 AND vacant >= 0 AND occupied + vacant > 0
QUALIFY row_number() OVER (
    PARTITION BY centre_id, car_park, retrieved_at ORDER BY occupied DESC, vacant DESC) = 1
