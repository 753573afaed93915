SELECT CASE WHEN car_park IS NOT NULL THEN 'car_park' WHEN centre_id IS NOT NULL THEN 'centre'
            WHEN week_start IS NOT NULL THEN 'week' ELSE 'all' END AS grain,
       week_start, centre_id, car_park, count(*) AS n_readings,
       count(DISTINCT (centre_id, car_park)) AS n_car_parks,
       count(*) FILTER (fill >= 0.95) AS n_full, sum(occupied) / sum(capacity) AS use_ratio
FROM (SELECT *, date_trunc('week', retrieved_at)::DATE AS week_start FROM {{readings}})
GROUP BY ROLLUP (week_start, centre_id, car_park)
HAVING count(*) > 0
