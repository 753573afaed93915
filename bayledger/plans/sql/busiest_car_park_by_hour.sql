SELECT centre_id, hour(retrieved_at)::INT AS hour, car_park, avg(occupied) AS avg_occupied
FROM parking_history
WHERE car_park <> '?' AND occupied IS NOT NULL
GROUP BY centre_id, hour, car_park
QUALIFY row_number() OVER (PARTITION BY centre_id, hour ORDER BY avg_occupied DESC, car_park) = 1
