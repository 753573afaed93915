SELECT centre_id, car_park, isodow(retrieved_at)::INT AS weekday, hour(retrieved_at)::INT AS hour,
       count(*) AS n_readings, avg(fill) AS mean_fill, quantile_cont(fill, 0.5) AS median_fill,
       quantile_cont(fill, 0.9) AS p90_fill, avg((fill >= 0.95)::INT) AS full_share
FROM {{readings}}
GROUP BY ALL
