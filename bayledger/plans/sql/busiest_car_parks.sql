SELECT centre_id, car_park, avg(occupied) AS avg_occupied,
       row_number() OVER (
           PARTITION BY centre_id ORDER BY avg(occupied) DESC NULLS LAST, car_park
       )::INT AS busy_rank
FROM parking_history
GROUP BY centre_id, car_park
