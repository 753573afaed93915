WITH times AS (
    SELECT DISTINCT centre_id, retrieved_at, floor(epoch(retrieved_at) / 1800)::BIGINT AS tick
    FROM parking_history
)
SELECT centre_id, retrieved_at AS last_before, lead(retrieved_at) OVER in_order AS first_after,
       coalesce(lead(tick) OVER in_order - 1, (SELECT max(tick) FROM times)) - tick AS missed_ticks
FROM times
WINDOW in_order AS (PARTITION BY centre_id ORDER BY retrieved_at)
QUALIFY missed_ticks > 0
