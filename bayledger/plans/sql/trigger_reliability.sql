WITH timed AS (
    SELECT centre_id, retrieved_at::DATE AS run_date,
           if(trigger_kind IN ('dispatch', 'schedule'), trigger_kind, 'other') AS kind,
           time_bucket(INTERVAL 30 MINUTE, retrieved_at) AS tick,
           date_diff('second', tick, retrieved_at) AS delay
    FROM {{runs}}
), shared AS (
    SELECT *, count(DISTINCT kind) OVER (PARTITION BY centre_id, tick) AS n_kinds FROM timed
)
SELECT centre_id, run_date, kind, count(*) AS n_runs, count(DISTINCT tick) AS n_ticks,
       count(DISTINCT tick) FILTER (n_kinds = 1) AS sole_ticks, median(delay) AS median_delay_s,
       max(delay) AS max_delay_s
FROM shared
GROUP BY ALL
