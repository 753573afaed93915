WITH readings AS {{readings}}, grid AS (
    SELECT centre_id, car_park, unnest(generate_series(
        date_trunc('hour', min(retrieved_at)), max(retrieved_at), INTERVAL 30 MINUTE)) AS tick_at
    FROM readings
    GROUP BY centre_id, car_park
), spans AS (
    SELECT grid.*, a, b, date_diff('second', a.retrieved_at, b.retrieved_at) AS span_s,
           date_diff('second', a.retrieved_at, tick_at) / greatest(span_s, 1) AS part
    FROM grid
    ASOF JOIN readings AS a ON a.centre_id = grid.centre_id AND a.car_park = grid.car_park
     AND tick_at >= a.retrieved_at
    ASOF JOIN readings AS b ON b.centre_id = grid.centre_id AND b.car_park = grid.car_park
     AND tick_at <= b.retrieved_at
)
SELECT centre_id, car_park, tick_at, a.occupied + (b.occupied - a.occupied) * part AS occupied,
       a.vacant + (b.vacant - a.vacant) * part AS vacant, span_s
FROM spans
WHERE span_s <= 7200
