WITH days AS (
    SELECT centre_id, car_park, retrieved_at::DATE AS run_date, max(occupied) AS peak_occupied,
           first(retrieved_at ORDER BY occupied DESC, retrieved_at) AS peak_at,
           first(fill ORDER BY occupied DESC, retrieved_at) AS peak_fill,
           min(retrieved_at) FILTER (fill >= 0.95) AS first_full_at
    FROM {{readings}}
    GROUP BY ALL
)
SELECT *, CASE WHEN first_full_at IS NOT NULL THEN 1 + (
           SELECT count(*) FROM days AS other
           WHERE other.centre_id = days.centre_id AND other.run_date = days.run_date
             AND other.first_full_at < days.first_full_at) END::INT AS fill_order
FROM days
