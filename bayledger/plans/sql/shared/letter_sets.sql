-- The distinct letters of each accepted run.
SELECT run_id, centre_id, list_sort(list_distinct(list(car_park))) AS letters,
       count(*) FILTER (car_park = '?') AS n_unknown
FROM {{parking_verdicts}} AS verdicts LEFT JOIN {{snapshots}} AS snapshots USING (run_id, centre_id)
WHERE reject_reason IS NULL
GROUP BY ALL
