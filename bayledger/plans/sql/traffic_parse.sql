SELECT run_id, reject_reason, json_array_length(doc, '$.traffic.days')::BIGINT AS n_days,
       len(json_extract(doc, '$.traffic.days[*].hours[*]')) AS n_hours
FROM {{traffic_verdicts}}
