SELECT s.*, f.retrieved_at AS forecast_at, f.occupancy, f.alert_level
FROM (
    SELECT centre_id, retrieved_at, max(total_occupied) AS total_occupied
    FROM parking_history GROUP BY ALL
) AS s
ASOF LEFT JOIN {{forecasts}} AS f
  ON f.centre_id = s.centre_id AND f.hour_start = date_trunc('hour', s.retrieved_at)
 AND s.retrieved_at >= f.retrieved_at
