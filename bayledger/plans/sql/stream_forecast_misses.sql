WITH observations AS (
    SELECT centre_id, date_trunc('hour', retrieved_at) AS hour_start,
           max(total_occupied / (total_occupied + total_vacant)) AS observed
    FROM parking_history
    WHERE total_occupied >= 0 AND total_vacant >= 0 AND total_occupied + total_vacant > 0
    GROUP BY ALL
), expectations AS (
    SELECT centre_id, datestamp + to_hours(hour) AS hour_start, retrieved_at AS forecast_at,
           occupancy AS expected
    FROM traffic_history
    WHERE hour BETWEEN 0 AND 23 AND occupancy >= 0
      AND retrieved_at >= hour_start - INTERVAL 24 HOUR AND retrieved_at < hour_start
    QUALIFY row_number() OVER (
        PARTITION BY centre_id, hour_start ORDER BY retrieved_at DESC, occupancy DESC) = 1
)
SELECT * FROM expectations JOIN observations USING (centre_id, hour_start)
WHERE observed - expected > 0.1::DOUBLE
