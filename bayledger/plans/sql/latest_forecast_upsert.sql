SELECT centre_id, datestamp, hour, retrieved_at, occupancy, alert_level
FROM traffic_history
WHERE datestamp IS NOT NULL AND hour BETWEEN 0 AND 23
QUALIFY row_number() OVER (
    PARTITION BY centre_id, datestamp, hour
    ORDER BY retrieved_at DESC, occupancy DESC, alert_level DESC NULLS LAST) = 1
