-- The hours of accepted traffic responses, as sent and as stored.
WITH days AS (
    SELECT run_id, centre_id, retrieved_at, unnest(json_extract(doc, '$.traffic.days[*]')) AS d,
           unnest(range(json_array_length(doc, '$.traffic.days')::BIGINT)) AS day_pos
    FROM {{traffic_verdicts}}
), hours AS (
    SELECT * EXCLUDE (d), (d ->> 'datestamp')::DATE AS datestamp,
           unnest(json_extract(d, '$.hours[*]')) AS h,
           unnest(range(json_array_length(d, '$.hours')::BIGINT)) AS hour_pos
    FROM days
)
SELECT run_id, day_pos::INT AS day_pos, hour_pos::INT AS hour_pos, centre_id, retrieved_at,
       datestamp, h ->> 'timestamp' AS hour_text, (h ->> 'occupancy')::DOUBLE AS raw_occupancy,
       CASE WHEN contains(hour_text, 'T') THEN split_part(left(hour_text, 13), 'T', 2)::INT
            ELSE 0 END AS hour,
       printf('%.6f', raw_occupancy)::DOUBLE AS occupancy, h ->> 'alertLevel' AS alert_level
FROM hours
