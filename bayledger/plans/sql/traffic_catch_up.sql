WITH combined AS (
    SELECT centre_id, retrieved_at, alert_level, false AS added FROM traffic_history
    UNION ALL
    SELECT centre_id, retrieved_at, alert_level, true
    FROM {{sent_hours}} AS sent ANTI JOIN traffic_history USING (centre_id, retrieved_at)
    QUALIFY run_id = min(run_id) OVER (PARTITION BY centre_id, retrieved_at)
)
SELECT centre_id, retrieved_at::DATE AS run_date, count(*) AS n_rows,
       count(DISTINCT retrieved_at) AS n_times, count(*) FILTER (alert_level = 'RED') AS n_red,
       count(*) FILTER (added) AS n_added
FROM combined
GROUP BY ALL
