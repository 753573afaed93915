WITH levelled AS (
    SELECT *, if(alert_level IN ('GREEN', 'YELLOW', 'RED'), alert_level, 'OTHER') AS to_level
    FROM {{forecasts}}
), steps AS (
    SELECT lead_days::INT AS lead_days, lag(to_level) OVER in_order AS from_level, to_level,
           abs(occupancy - lag(occupancy) OVER in_order) AS revision
    FROM levelled
    WINDOW in_order AS (PARTITION BY centre_id, hour_start ORDER BY retrieved_at)
)
SELECT lead_days, from_level, to_level, count(*) AS n_steps,
       count(*) / sum(count(*)) OVER (PARTITION BY lead_days, from_level) AS share,
       avg(revision) AS mean_abs_revision
FROM steps
WHERE from_level IS NOT NULL
GROUP BY lead_days, from_level, to_level
