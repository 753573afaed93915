WITH fetches AS (
    SELECT centre_id, retrieved_at, unnest(['parking', 'traffic', 'page']) AS source,
           unnest([parking_body, traffic_body, page_html]) IS NULL AS failed
    FROM {{runs}}
), windowed AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, retrieved_at)
              - to_minutes(unnest([0, 30, 60, 90])) AS window_start
    FROM fetches
)
SELECT centre_id, source, window_start, count(*) AS n_runs, count(*) FILTER (failed) AS n_failed
FROM windowed
GROUP BY ALL
HAVING n_failed >= 2 AND n_failed >= n_runs / 2
