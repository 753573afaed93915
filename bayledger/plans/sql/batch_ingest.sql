SELECT run_id, feed, centre_id, if(reject_reason IS NULL, 'ok', 'failed') AS status, n_rows
FROM {{verdicts}}
