WITH marked AS (
    SELECT *, (epoch_us(captured_at) - lag(epoch_us(captured_at)) OVER (
        PARTITION BY centre_id ORDER BY captured_at) < 900000000) IS NOT TRUE AS starts
    FROM {{runs}}
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY centre_id ORDER BY captured_at) AS n FROM marked
)
SELECT centre_id, min(retrieved_at) AS started_at, max(retrieved_at) AS last_run_at,
       count(*) AS n_runs, count(*) FILTER (trigger_kind = 'schedule') AS n_schedule,
       count(*) FILTER (list_count([parking_body, traffic_body, page_html]) < 3) AS n_fetch_failed
FROM numbered
GROUP BY centre_id, n
HAVING count(*) >= 2
