WITH copies AS (
    SELECT 'parking' AS feed, *, count(*) AS n FROM parking_history GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'traffic' AS feed, *, count(*) AS n FROM traffic_history GROUP BY ALL
)
SELECT feed, centre_id, date_trunc('month', retrieved_at)::DATE AS month_start,
       sum(n)::BIGINT AS rows_in, count(*) AS rows_out, count(DISTINCT retrieved_at) AS n_times,
       min(retrieved_at) AS first_at, max(retrieved_at) AS last_at
FROM copies
GROUP BY ALL
