WITH parking AS (
    SELECT 'parking' AS feed, centre_id, count(*) AS n_rows,
           count(*) FILTER (car_park = '?') AS unknown_letter,
           count(*) FILTER (car_park = 'D') AS private_letter,
           count(*) - count(occupied + vacant + total_occupied + total_vacant) AS null_count,
           count(*) FILTER (
               occupied < 0 OR vacant < 0 OR total_occupied < 0 OR total_vacant < 0
           ) AS negative_count,
           count(*) FILTER (occupied > total_occupied) AS above_total,
           count(*) - count(DISTINCT parking_history) AS repeated_row
    FROM parking_history GROUP BY centre_id
), traffic AS (
    SELECT 'traffic' AS feed, centre_id, count(*) AS n_rows,
           count(*) - count(datestamp) AS null_date,
           count(*) FILTER (datestamp - retrieved_at::DATE NOT BETWEEN 0 AND 6) AS outside_week,
           count(*) FILTER (hour NOT BETWEEN 0 AND 23) AS bad_hour,
           count(*) FILTER (occupancy < 0) AS negative_occupancy,
           count(*) - count(*) FILTER (alert_level IN ('GREEN', 'YELLOW', 'RED')) AS bad_level,
           count(*) - count(DISTINCT traffic_history) AS repeated_row
    FROM traffic_history GROUP BY centre_id
)
SELECT feed, centre_id, check_name, n_rows, n_bad
FROM (
    UNPIVOT (SELECT * FROM parking UNION ALL BY NAME SELECT * FROM traffic)
    ON COLUMNS(* EXCLUDE (feed, centre_id, n_rows)) INTO NAME check_name VALUE n_bad
)
