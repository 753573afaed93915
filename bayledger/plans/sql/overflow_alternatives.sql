WITH readings AS (SELECT * FROM {{readings}} WHERE car_park <> 'D'), choices AS (
    SELECT f.centre_id, f.car_park AS full_car_park, coalesce(o.car_park, 'none') AS alternative,
           o.vacant
    FROM readings AS f
    LEFT JOIN readings AS o
      ON o.centre_id = f.centre_id AND o.retrieved_at = f.retrieved_at AND o.fill < 0.95
    WHERE f.fill >= 0.95
    QUALIFY row_number() OVER (
        PARTITION BY f.centre_id, f.car_park, f.retrieved_at ORDER BY o.vacant DESC, o.car_park) = 1
)
SELECT centre_id, full_car_park, alternative, count(*) AS n_times, avg(vacant) AS mean_vacant
FROM choices
GROUP BY ALL
