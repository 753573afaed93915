WITH marked AS (
    SELECT *, occupancy IS DISTINCT FROM lag(occupancy) OVER in_order
              OR alert_level IS DISTINCT FROM lag(alert_level) OVER in_order AS starts
    FROM {{forecasts}}
    WINDOW in_order AS (PARTITION BY centre_id, hour_start ORDER BY retrieved_at)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (
        PARTITION BY centre_id, hour_start ORDER BY retrieved_at)::INT AS version_no
    FROM marked
)
SELECT centre_id, datestamp, hour, version_no, min(retrieved_at) AS valid_from,
       lead(min(retrieved_at)) OVER (
           PARTITION BY centre_id, datestamp, hour ORDER BY version_no) AS valid_to,
       occupancy, alert_level, count(*) AS n_runs
FROM numbered
GROUP BY centre_id, datestamp, hour, version_no, occupancy, alert_level
