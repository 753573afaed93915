WITH marked AS (
    SELECT *, (occupied = lag(occupied) OVER in_order AND vacant = lag(vacant) OVER in_order
               AND retrieved_at <= lag(retrieved_at) OVER in_order + INTERVAL 90 MINUTE
              ) IS NOT TRUE AS starts
    FROM {{readings}}
    WINDOW in_order AS (PARTITION BY centre_id, car_park ORDER BY retrieved_at)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY centre_id, car_park ORDER BY retrieved_at) AS n
    FROM marked
)
SELECT centre_id, car_park, min(retrieved_at) AS stuck_from, max(retrieved_at) AS stuck_to,
       count(*) AS n_readings, occupied, vacant
FROM numbered
WHERE fill >= 0.1
GROUP BY centre_id, car_park, n, occupied, vacant
HAVING stuck_to >= stuck_from + INTERVAL 4 HOUR
