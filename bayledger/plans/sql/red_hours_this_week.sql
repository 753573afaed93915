WITH latest AS (
    SELECT * FROM traffic_history
    QUALIFY retrieved_at = max(retrieved_at) OVER (PARTITION BY centre_id, datestamp)
        AND datestamp - (max(retrieved_at) OVER (PARTITION BY centre_id))::DATE BETWEEN 0 AND 6
)
SELECT centre_id, datestamp, count(DISTINCT hour) AS red_hours
FROM latest
WHERE alert_level = 'RED'
GROUP BY ALL
