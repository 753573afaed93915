SELECT centre_id, car_park, date_trunc('hour', retrieved_at) AS hour_start, count(*) AS n_rows,
       avg(occupied) AS avg_occupied, min(occupied) AS min_occupied, max(occupied) AS max_occupied
FROM {{snapshots}}
WHERE car_park <> '?' AND occupied IS NOT NULL
GROUP BY ALL
