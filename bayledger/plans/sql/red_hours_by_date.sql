SELECT centre_id, datestamp, count(*) AS red_hours
FROM traffic_history
WHERE alert_level = 'RED'
GROUP BY ALL
