WITH incidents (centre_id, kind, subject, starts, ends) AS (
    SELECT centre_id, 'outage', feed, started_at, last_failed_at FROM {{feed_outages}}
    UNION ALL
    SELECT centre_id, 'stuck', car_park, stuck_from, stuck_to FROM {{stuck_counters}}
    UNION ALL
    SELECT centre_id, 'full', car_park, started_at, last_full_at FROM {{full_episodes}}
    UNION ALL
    SELECT centre_id, 'red', 'centre', starts_at, ends_at - INTERVAL 1 SECOND FROM {{red_windows}}
)
SELECT centre_id, a.kind AS kind_a, a.subject AS subject_a, a.starts AS start_a,
       b.kind AS kind_b, b.subject AS subject_b, b.starts AS start_b,
       greatest(a.starts, b.starts) AS overlap_from, least(a.ends, b.ends) AS overlap_to,
       date_diff('second', overlap_from, overlap_to) AS overlap_s
FROM incidents a JOIN incidents b USING (centre_id)
WHERE (a.kind, a.subject) < (b.kind, b.subject) AND a.starts <= b.ends AND b.starts <= a.ends
