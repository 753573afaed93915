WITH known AS (
    SELECT *, date_trunc('week', datestamp)::TIMESTAMP AS as_of
    FROM traffic_history
    WHERE retrieved_at <= as_of AND as_of <= (SELECT max(retrieved_at) FROM traffic_history)
    QUALIFY retrieved_at = max(retrieved_at) OVER (PARTITION BY centre_id, datestamp)
)
SELECT centre_id, datestamp, as_of, retrieved_at, count(DISTINCT hour) AS n_hours,
       count(DISTINCT hour) FILTER (alert_level = 'RED') AS red_hours,
       max(occupancy) AS peak_occupancy
FROM known
GROUP BY ALL
