WITH snapshots AS (
    SELECT centre_id, retrieved_at, total_occupied - sum(occupied) AS cars,
           total_occupied + total_vacant - sum(occupied + vacant) AS spaces
    FROM (SELECT DISTINCT * FROM parking_history)
    GROUP BY centre_id, retrieved_at, total_occupied, total_vacant
    HAVING count(*) = count(occupied + vacant + total_occupied + total_vacant)
)
SELECT centre_id, retrieved_at::DATE AS run_date, count(*) AS n_snapshots,
       count(*) FILTER (cars = 0 AND spaces = 0) AS n_balanced, avg(cars) AS mean_extra_cars,
       median(spaces::DOUBLE) AS median_extra_spaces
FROM snapshots
GROUP BY ALL
