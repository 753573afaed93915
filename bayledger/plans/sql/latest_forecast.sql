SELECT * FROM traffic_history
QUALIFY retrieved_at = max(retrieved_at) OVER (PARTITION BY centre_id, datestamp)
