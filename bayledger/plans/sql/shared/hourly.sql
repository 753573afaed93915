-- The readings of each car park and clock hour.
SELECT centre_id, car_park, date_trunc('hour', retrieved_at) AS hour_start, avg(fill) AS mean_fill,
       avg(occupied) AS mean_occupied, max(fill) >= 0.95 AS is_full
FROM {{readings}}
GROUP BY ALL
