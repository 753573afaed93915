WITH marked AS (
    SELECT *, car_park IS DISTINCT FROM lag(car_park) OVER (
        PARTITION BY centre_id, region_id ORDER BY captured_at, run_id) AS starts
    FROM {{sightings}}
), numbered AS (
    SELECT *, sum(starts::INT) OVER (
        PARTITION BY centre_id, region_id ORDER BY captured_at, run_id)::INT AS period_no
    FROM marked
)
SELECT centre_id, region_id, period_no, car_park, min(retrieved_at) AS valid_from,
       max(retrieved_at) AS last_seen,
       lead(min(retrieved_at)) OVER (
           PARTITION BY centre_id, region_id ORDER BY period_no) AS valid_to,
       count(*) AS n_runs
FROM numbered
GROUP BY centre_id, region_id, period_no, car_park
