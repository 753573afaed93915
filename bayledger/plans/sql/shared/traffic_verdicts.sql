-- Each traffic response with its verdict and, if accepted, its document.
WITH documents AS (
    SELECT run_id, centre_id, captured_at, retrieved_at, traffic_body AS body,
           CASE WHEN json_valid(traffic_body) THEN traffic_body::JSON END AS doc
    FROM {{runs}}
), days AS (
    SELECT run_id, centre_id, unnest(json_extract(doc, '$.traffic.days[*]')) AS d FROM documents
), hours AS (
    SELECT run_id, centre_id, unnest(json_extract(d, '$.hours[*]')) AS h FROM days
), flawed AS (
    SELECT run_id, centre_id FROM days
    WHERE (json_type(d, '$.hours') = 'ARRAY' AND (
        json_type(d, '$.datestamp') = 'NULL'
        OR try_cast(d ->> 'datestamp' AS DATE)::VARCHAR = (d ->> 'datestamp'))) IS NOT TRUE
    UNION
    SELECT run_id, centre_id FROM hours
    WHERE (json_type(h, '$.timestamp') = 'VARCHAR'
       AND json_type(h, '$.occupancy') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       AND json_type(h, '$.alertLevel') NOT IN ('OBJECT', 'ARRAY')
       AND (NOT contains(h ->> 'timestamp', 'T') OR regexp_full_match(
            split_part(left(h ->> 'timestamp', 13), 'T', 2), '\s*[+-]?\d+\s*'))) IS NOT TRUE
), judged AS (
    SELECT documents.*, CASE
        WHEN body IS NULL THEN 'fetch_failed'
        WHEN doc IS NULL THEN 'invalid_json'
        WHEN json_type(doc, '$.traffic.days') = 'ARRAY' AND flawed.run_id IS NULL THEN NULL
        ELSE 'invalid_payload' END AS reject_reason
    FROM documents LEFT JOIN flawed USING (run_id, centre_id)
)
SELECT * REPLACE (CASE WHEN reject_reason IS NULL THEN doc END AS doc) FROM judged
