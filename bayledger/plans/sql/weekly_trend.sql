WITH days AS (
    SELECT centre_id, car_park, hour_start::DATE AS run_date, avg(mean_fill) AS day_fill
    FROM {{hourly}}
    GROUP BY ALL
)
SELECT days.*, avg(past.day_fill) FILTER (past.run_date > days.run_date - 7) AS trailing_fill,
       count(*) FILTER (past.run_date > days.run_date - 7)::INT AS trailing_days,
       max(past.day_fill) FILTER (past.run_date = days.run_date - 7) AS week_ago_fill
FROM days JOIN days AS past USING (centre_id, car_park)
WHERE days.run_date - past.run_date BETWEEN 0 AND 7
GROUP BY ALL
