SELECT p.centre_id, p.retrieved_at::DATE AS run_date, count(*) AS n_runs,
       count(p.reject_reason) AS parking_failed, count(t.reject_reason) AS traffic_failed,
       count(p.reject_reason || t.reject_reason) AS both_failed,
       count(*) FILTER (p.reject_reason IS NULL AND listed.run_id IS NULL) AS fallback_runs,
       coalesce(sum(n_unknown), 0)::BIGINT AS unknown_entries,
       count(*) FILTER (letters <> ['A', 'B', 'C', 'E', 'F']) AS mismatch_runs
FROM {{parking_verdicts}} AS p
JOIN {{traffic_verdicts}} AS t USING (run_id)
LEFT JOIN {{letter_sets}} AS letter_sets USING (run_id)
LEFT JOIN (SELECT DISTINCT run_id FROM {{matches}}) AS listed USING (run_id)
GROUP BY ALL
