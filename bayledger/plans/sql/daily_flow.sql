WITH steps AS (
    SELECT *, lag(occupied) OVER in_order AS earlier,
           date_diff('second', lag(retrieved_at) OVER in_order, retrieved_at) AS length_s
    FROM {{readings}}
    WINDOW in_order AS (PARTITION BY centre_id, car_park ORDER BY retrieved_at)
)
SELECT centre_id, car_park, retrieved_at::DATE AS run_date,
       sum(greatest(occupied - earlier, 0))::BIGINT AS net_arrivals,
       sum(greatest(earlier - occupied, 0))::BIGINT AS net_departures,
       sum(length_s)::BIGINT AS covered_s,
       sum(length_s / 3600 * (occupied + earlier) / 2) AS vehicle_hours
FROM steps
WHERE length_s <= 3600
GROUP BY ALL
