WITH arrivals AS (
    SELECT DISTINCT centre_id,
           date_trunc('second', timezone('UTC', landed_at)) + INTERVAL 10 HOUR AS last_arrival_at
    FROM captures
)
SELECT *, last_arrival_at + INTERVAL 75 MINUTE AS alarm_at,
       lead(last_arrival_at) OVER (PARTITION BY centre_id ORDER BY last_arrival_at) AS resumed_at,
       date_diff('second', last_arrival_at, resumed_at) AS silent_s
FROM arrivals
QUALIFY coalesce(resumed_at, max(last_arrival_at) OVER ()) > alarm_at
