-- The last forecast of each hour.
SELECT * FROM {{forecasts}}
QUALIFY retrieved_at = max(retrieved_at) OVER (PARTITION BY centre_id, hour_start)
