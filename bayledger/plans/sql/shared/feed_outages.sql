WITH numbered AS (
    SELECT *, lead(retrieved_at) OVER in_order AS next_at, row_number() OVER in_order AS place,
           count(*) FILTER (reject_reason IS NULL) OVER in_order AS successes
    FROM {{verdicts}}
    WINDOW in_order AS (PARTITION BY centre_id, feed ORDER BY captured_at, run_id)
)
SELECT feed, arg_min(run_id, place) AS first_run_id, centre_id, min(retrieved_at) AS started_at,
       max(retrieved_at) AS last_failed_at, arg_max_null(next_at, place) AS recovered_at,
       count(*) AS n_runs, count(*) FILTER (body IS NULL) AS n_fetch_failed
FROM numbered
WHERE reject_reason IS NOT NULL
GROUP BY centre_id, feed, successes
HAVING count(*) >= 2
