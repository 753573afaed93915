SELECT run_id, feed, centre_id, reject_reason, body FROM {{verdicts}}
WHERE reject_reason IS NOT NULL
