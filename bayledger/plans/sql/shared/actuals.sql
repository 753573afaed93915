-- Each centre's observed occupancy per clock hour.
SELECT centre_id, date_trunc('hour', retrieved_at) AS hour_start,
       avg(total_occupied / (total_occupied + total_vacant)) AS actual
FROM (
    SELECT DISTINCT centre_id, retrieved_at, total_occupied, total_vacant FROM parking_history
    WHERE total_occupied >= 0 AND total_vacant >= 0 AND total_occupied + total_vacant > 0
)
GROUP BY ALL
