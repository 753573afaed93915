WITH responses AS (
    SELECT run_id, centre_id, retrieved_at, unnest(['parking', 'traffic', 'page']) AS source,
           unnest([parking_body, traffic_body, page_html]) AS body
    FROM {{runs}}
)
SELECT source, min(run_id) AS sample_run_id, strlen(body) AS n_bytes, count(*) AS n_runs,
       count(DISTINCT centre_id) AS n_centres, count(*) / sum(count(*)) OVER same_source AS share,
       min(retrieved_at) AS first_seen, max(retrieved_at) AS last_seen
FROM responses
WHERE body IS NOT NULL
GROUP BY source, body
WINDOW same_source AS (PARTITION BY source)
QUALIFY n_runs >= 2 AND 1000 * n_runs >= sum(count(*)) OVER same_source
