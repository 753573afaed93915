-- Each parking response with its verdict and, if accepted, its document.
WITH documents AS (
    SELECT run_id, centre_id, captured_at, retrieved_at, parking_body AS body,
           CASE WHEN json_valid(parking_body) THEN parking_body::JSON END AS doc
    FROM {{runs}}
), judged AS (
    SELECT *, CASE
        WHEN body IS NULL THEN 'fetch_failed'
        WHEN doc IS NULL THEN 'invalid_json'
        WHEN json_type(doc, '$.totalOccupied') IN ('BIGINT', 'UBIGINT', 'NULL')
         AND json_type(doc, '$.totalVacant') IN ('BIGINT', 'UBIGINT', 'NULL')
         AND json_type(doc, '$.occupancy') = 'ARRAY'
         AND len(list_filter(json_extract(doc, '$.occupancy[*]'), lambda e: (
                 json_type(e, '$.id') NOT IN ('OBJECT', 'ARRAY')
             AND json_type(e, '$.occupied') IN ('BIGINT', 'UBIGINT', 'NULL')
             AND json_type(e, '$.vacant') IN ('BIGINT', 'UBIGINT', 'NULL')) IS NOT TRUE)) = 0
        THEN NULL
        ELSE 'invalid_payload' END AS reject_reason
    FROM documents
)
SELECT * REPLACE (CASE WHEN reject_reason IS NULL THEN doc END AS doc) FROM judged
