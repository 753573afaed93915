-- The last forecast of each hour from before its date.
SELECT * FROM {{forecasts}} WHERE retrieved_at < datestamp
QUALIFY retrieved_at = max(retrieved_at) OVER (PARTITION BY centre_id, hour_start)
