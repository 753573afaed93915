WITH red AS (
    SELECT *, hour_start - to_hours(
        row_number() OVER (PARTITION BY centre_id ORDER BY hour_start)) AS anchor
    FROM {{newest_forecasts}}
    WHERE alert_level = 'RED'
)
SELECT centre_id, min(hour_start) AS starts_at, max(hour_start) + INTERVAL 1 HOUR AS ends_at,
       count(*) AS n_hours, max(occupancy) AS peak_occupancy,
       count(*) FILTER (occupancy > 1) AS over_capacity_hours
FROM red
GROUP BY centre_id, anchor
