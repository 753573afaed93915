WITH RECURSIVE bodies AS (
    SELECT run_id, centre_id, retrieved_at, unnest(['parking', 'traffic']) AS feed,
           unnest([parking_body, traffic_body]) AS body
    FROM {{runs}}
), nodes AS (
    SELECT run_id, centre_id, retrieved_at, feed, '$' AS json_path, body::JSON AS node
    FROM bodies WHERE json_valid(body)
    UNION ALL
    SELECT run_id, centre_id, retrieved_at, feed,
           json_path || coalesce('.' || unnest(json_keys(node)), '[]'),
           unnest(if(json_type(node) = 'ARRAY',
                     json_extract(node, '$[*]'), json_extract(node, '$.*')))
    FROM nodes WHERE json_type(node) IN ('ARRAY', 'OBJECT')
)
SELECT feed, json_path,
       CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(node) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(node)) END AS json_type,
       count(DISTINCT run_id) AS n_runs, count(DISTINCT centre_id) AS n_centres,
       min(retrieved_at) AS first_seen, max(retrieved_at) AS last_seen
FROM nodes
GROUP BY ALL
