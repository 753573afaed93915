WITH history AS {{csv_rows}}
SELECT centre_id, 'avg_occupied' AS report, car_park AS item, avg(occupied) AS amount
FROM history WHERE feed = 'parking' GROUP BY ALL
UNION ALL
SELECT centre_id, 'red_hours', datestamp::VARCHAR, count(*)
FROM history WHERE alert_level = 'RED' GROUP BY ALL
