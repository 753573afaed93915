WITH placed AS (
    SELECT *, (centre_id, car_park, hour(retrieved_at), isodow(retrieved_at) > 5) AS peers
    FROM {{readings}}
), centred AS (
    SELECT *, median(occupied) OVER (PARTITION BY peers) AS typical FROM placed
)
SELECT centre_id, car_park, retrieved_at, occupied, typical,
       median(abs(occupied - typical)) OVER (PARTITION BY peers) AS spread,
       (occupied - typical) / greatest(spread, 1) AS score
FROM centred
QUALIFY count(*) OVER (PARTITION BY peers) >= 8 AND abs(score) > 6
