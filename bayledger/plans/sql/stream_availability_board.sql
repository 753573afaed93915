WITH board AS (
    SELECT * FROM {{readings}} WHERE car_park <> 'D'
    QUALIFY retrieved_at = max(retrieved_at) OVER (PARTITION BY centre_id, car_park)
)
SELECT centre_id, car_park, car_park_name, retrieved_at, vacant, fill,
       retrieved_at + INTERVAL 60 MINUTE < (SELECT max(retrieved_at) FROM board) AS is_stale
FROM board LEFT JOIN car_parks USING (centre_id, car_park)
