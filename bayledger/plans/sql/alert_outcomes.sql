SELECT centre_id, if(alert_level IN ('GREEN', 'YELLOW', 'RED'), alert_level, 'OTHER') AS level,
       count(*) AS n_hours, count(*) FILTER (was_full) AS n_full, avg(was_full::INT) AS full_rate
FROM {{day_ahead_forecasts}} AS forecasts
JOIN (
    SELECT centre_id, hour_start, bool_or(is_full) AS was_full
    FROM {{hourly}} WHERE car_park <> 'D' GROUP BY ALL
) AS outcomes USING (centre_id, hour_start)
GROUP BY ALL
