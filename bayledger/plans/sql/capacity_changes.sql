WITH daily AS (
    SELECT centre_id, car_park, retrieved_at::DATE AS run_date, capacity
    FROM {{readings}}
    GROUP BY centre_id, car_park, run_date, capacity
    QUALIFY row_number() OVER (
        PARTITION BY centre_id, car_park, run_date ORDER BY count(*) DESC, capacity DESC) = 1
)
SELECT centre_id, car_park, run_date AS change_date, lag(run_date) OVER by_date AS previous_date,
       lag(capacity) OVER by_date AS old_capacity, capacity AS new_capacity
FROM daily
WINDOW by_date AS (PARTITION BY centre_id, car_park ORDER BY run_date)
QUALIFY old_capacity <> new_capacity
