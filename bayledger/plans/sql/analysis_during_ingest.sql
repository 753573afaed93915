WITH seen AS (
    SELECT run_id, unnest(range(
        CASE WHEN landed_at < TIMESTAMPTZ '2023-10-01 00:00:00+10' THEN 1
             WHEN landed_at < TIMESTAMPTZ '2023-10-01 12:00:00+10' THEN 2
             ELSE 3 END, 4))::INT AS read_no
    FROM captures
)
SELECT read_no, centre_id, 'avg_occupied' AS report, car_park AS item, avg(occupied) AS amount
FROM {{snapshots}} AS snapshots JOIN seen USING (run_id)
GROUP BY ALL
UNION ALL
SELECT read_no, centre_id, 'red_hours', datestamp::VARCHAR, count(*)
FROM {{sent_hours}} AS sent JOIN seen USING (run_id)
WHERE alert_level = 'RED'
GROUP BY ALL
