WITH incoming AS (
    SELECT centre_id, retrieved_at, car_park, occupied FROM {{snapshots}}
    QUALIFY run_id = max(run_id) OVER (PARTITION BY centre_id, retrieved_at)
), merged AS (
    SELECT centre_id, retrieved_at, car_park, occupied
    FROM parking_history ANTI JOIN incoming USING (centre_id, retrieved_at)
    UNION ALL
    SELECT * FROM incoming
)
SELECT centre_id, retrieved_at::DATE AS run_date, count(*) AS n_rows,
       count(DISTINCT retrieved_at) AS n_times, count(*) FILTER (car_park = '?') AS n_unknown,
       sum(occupied)::BIGINT AS sum_occupied
FROM merged
GROUP BY ALL
