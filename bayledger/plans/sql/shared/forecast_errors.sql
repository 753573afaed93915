-- The error of each forecast made before its hour.
SELECT centre_id, lead_days::INT AS lead_days, hour, occupancy - actual AS error
FROM {{forecasts}} AS forecasts JOIN {{actuals}} AS actuals USING (centre_id, hour_start)
WHERE retrieved_at < hour_start
