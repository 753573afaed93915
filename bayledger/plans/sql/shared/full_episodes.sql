WITH marked AS (
    SELECT *, (retrieved_at < INTERVAL 45 MINUTE + lag(retrieved_at) OVER (
        PARTITION BY centre_id, car_park ORDER BY retrieved_at)) IS NOT TRUE AS starts
    FROM {{readings}}
    WHERE fill >= 0.95
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY centre_id, car_park ORDER BY retrieved_at) AS n
    FROM marked
)
SELECT centre_id, car_park, min(retrieved_at) AS started_at, max(retrieved_at) AS last_full_at,
       count(*) AS n_readings, min(vacant) AS min_vacant
FROM numbered
GROUP BY centre_id, car_park, n
