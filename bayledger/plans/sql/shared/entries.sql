-- The entries of accepted parking responses.
SELECT run_id, pos::INT AS pos, centre_id, captured_at, retrieved_at, e ->> 'id' AS region_id,
       (e ->> 'occupied')::BIGINT AS occupied, (e ->> 'vacant')::BIGINT AS vacant,
       total_occupied, total_vacant
FROM (
    SELECT run_id, centre_id, captured_at, retrieved_at,
           (doc ->> 'totalOccupied')::BIGINT AS total_occupied,
           (doc ->> 'totalVacant')::BIGINT AS total_vacant,
           unnest(json_extract(doc, '$.occupancy[*]')) AS e,
           unnest(range(json_array_length(doc, '$.occupancy')::BIGINT)) AS pos
    FROM {{parking_verdicts}}
)
