WITH frontiers AS (
    SELECT run_id, centre_id, retrieved_at, epoch_us(max(captured_at) OVER (
               PARTITION BY centre_id ORDER BY epoch_us(landed_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(captured_at) AS behind
    FROM {{runs}}
)
SELECT run_id, centre_id, retrieved_at, behind // 1000000 AS behind_s
FROM frontiers
WHERE behind > 3600000000
