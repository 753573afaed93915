WITH attempts AS (
    SELECT verdicts.centre_id, hour(retrieved_at)::INT AS hour, feed, reject_reason,
           if(captures.trigger_kind IN ('dispatch', 'schedule'), captures.trigger_kind, 'other') AS kind
    FROM {{verdicts}} AS verdicts JOIN captures USING (run_id)
), failed AS (
    SELECT centre_id, kind, hour, feed, reject_reason, count(*) AS n_failed
    FROM attempts
    WHERE reject_reason IS NOT NULL
    GROUP BY CUBE (centre_id, kind, hour, feed, reject_reason)
    HAVING count(*) >= 5
), tried AS (
    SELECT centre_id, kind, hour, feed, count(*) AS n_attempts
    FROM attempts
    GROUP BY CUBE (centre_id, kind, hour, feed)
)
SELECT f.*, n_attempts, n_failed / n_attempts AS failure_rate
FROM failed f JOIN tried t
  ON f.centre_id IS NOT DISTINCT FROM t.centre_id AND f.kind IS NOT DISTINCT FROM t.kind
 AND f.hour IS NOT DISTINCT FROM t.hour AND f.feed IS NOT DISTINCT FROM t.feed
