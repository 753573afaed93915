SELECT centre_id, car_park, retrieved_at::DATE AS run_date, count(*) AS n_rows,
       avg(occupied) AS avg_occupied, max(occupied) AS max_occupied, min(vacant) AS min_vacant,
       count(run_id) > 0 AS refreshed
FROM (SELECT * FROM parking_history UNION ALL BY NAME SELECT * FROM {{snapshots}})
GROUP BY ALL
