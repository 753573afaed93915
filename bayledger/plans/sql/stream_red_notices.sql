WITH editions AS (
    SELECT centre_id, datestamp, retrieved_at, max(occupancy) FILTER (alert_level = 'RED') AS peak
    FROM traffic_history
    WHERE datestamp IS NOT NULL
    GROUP BY ALL
)
SELECT centre_id, datestamp, min(retrieved_at) FILTER (peak IS NOT NULL) AS first_red_at,
       max(retrieved_at) FILTER (peak IS NOT NULL) AS last_red_at, max(peak) AS peak_occupancy,
       if(arg_max(peak IS NOT NULL, retrieved_at), 'active', 'withdrawn') AS status
FROM editions
GROUP BY ALL
HAVING count(peak) > 0
