WITH coverage AS (
    SELECT run_id, min(datestamp) AS first_date, count(*) AS n_rows,
           count(DISTINCT (datestamp, hour)) FILTER (
               datestamp - retrieved_at::DATE BETWEEN 0 AND 6 AND hour BETWEEN 0 AND 23) AS n_pairs
    FROM {{sent_hours}}
    GROUP BY ALL
)
SELECT run_id, centre_id, retrieved_at, retrieved_at::DATE AS start_date, first_date,
       CASE WHEN reject_reason IS NULL THEN 168 - coalesce(n_pairs, 0) END AS missing_hours,
       CASE WHEN reject_reason IS NULL THEN coalesce(n_rows - n_pairs, 0) END AS extra_rows
FROM {{traffic_verdicts}} AS verdicts LEFT JOIN coverage USING (run_id)
