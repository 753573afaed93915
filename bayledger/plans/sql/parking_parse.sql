SELECT run_id, reject_reason, (doc ->> 'totalOccupied')::BIGINT AS total_occupied,
       (doc ->> 'totalVacant')::BIGINT AS total_vacant,
       json_array_length(doc, '$.occupancy')::BIGINT AS n_entries
FROM {{parking_verdicts}}
