-- Both feeds' verdicts, with the number of history rows that each response gives.
SELECT * EXCLUDE (doc), 'parking' AS feed,
       coalesce(len(json_extract(doc, '$.occupancy[*]')), 0) AS n_rows
FROM {{parking_verdicts}}
UNION ALL
SELECT * EXCLUDE (doc), 'traffic',
       coalesce(len(json_extract(doc, '$.traffic.days[*].hours[*]')), 0)
FROM {{traffic_verdicts}}
