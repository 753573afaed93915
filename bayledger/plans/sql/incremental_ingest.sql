SELECT centre_id, 'parking' AS feed, retrieved_at, count(*) AS n_rows,
       count(*) FILTER (car_park = '?') AS n_flagged, sum(occupied)::DOUBLE AS value_sum
FROM {{snapshots}}
GROUP BY ALL
UNION ALL
SELECT centre_id, 'traffic', retrieved_at, count(*), count(*) FILTER (alert_level = 'RED'),
       sum(occupancy)
FROM {{sent_hours}}
GROUP BY ALL
