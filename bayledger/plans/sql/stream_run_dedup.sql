WITH ticks AS (
    SELECT centre_id, time_bucket(INTERVAL 30 MINUTE, retrieved_at) AS tick_at, run_id, captured_at,
           list_count([parking_body, traffic_body, page_html])::INT AS n_responses
    FROM {{runs}}
)
SELECT * EXCLUDE (captured_at), count(*) OVER (PARTITION BY centre_id, tick_at) - 1 AS n_dropped
FROM ticks
QUALIFY row_number() OVER (
    PARTITION BY centre_id, tick_at ORDER BY n_responses DESC, captured_at, run_id) = 1
