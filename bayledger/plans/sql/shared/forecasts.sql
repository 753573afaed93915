-- The unambiguous forecasts of real hours.
SELECT *, datestamp + to_hours(hour) AS hour_start, datestamp - retrieved_at::DATE AS lead_days
FROM (
    SELECT DISTINCT * FROM traffic_history
    WHERE datestamp IS NOT NULL AND hour BETWEEN 0 AND 23 AND occupancy >= 0
)
QUALIFY count(*) OVER (PARTITION BY centre_id, retrieved_at, datestamp, hour) = 1
