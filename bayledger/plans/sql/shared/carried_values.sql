-- The exact numbers of forecast values kept, new and gone between dates up to six days apart.
WITH held AS (
    SELECT DISTINCT centre_id, retrieved_at::DATE AS run_date,
           (datestamp, hour, occupancy, alert_level) AS said
    FROM traffic_history
), sizes AS (
    SELECT centre_id, run_date, count(*) AS n FROM held GROUP BY run_date, ROLLUP (centre_id)
), kept AS (
    SELECT centre_id, a.run_date AS from_date, b.run_date AS to_date, count(*) AS n
    FROM held a JOIN held b USING (centre_id, said)
    GROUP BY from_date, to_date, ROLLUP (centre_id)
)
SELECT a.centre_id, a.run_date AS from_date, b.run_date AS to_date, coalesce(kept.n, 0) AS n_kept,
       b.n - n_kept AS n_new, a.n - n_kept AS n_gone
FROM sizes a
JOIN sizes b ON a.centre_id IS NOT DISTINCT FROM b.centre_id
LEFT JOIN kept ON kept.centre_id IS NOT DISTINCT FROM a.centre_id
              AND kept.from_date = a.run_date AND kept.to_date = b.run_date
WHERE b.run_date - a.run_date BETWEEN 1 AND 6
