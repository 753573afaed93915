WITH newest AS {{newest_forecasts}}
SELECT centre_id, datestamp, opening.hour AS start_hour, avg(visit.occupancy) AS mean_occupancy,
       count(*) FILTER (visit.alert_level = 'GREEN') = 3 AS all_green
FROM newest AS opening JOIN newest AS visit USING (centre_id, datestamp)
WHERE opening.hour BETWEEN 9 AND 18 AND visit.hour - opening.hour BETWEEN 0 AND 2
GROUP BY centre_id, datestamp, opening.hour
HAVING count(*) = 3
QUALIFY row_number() OVER (
    PARTITION BY centre_id, datestamp
    ORDER BY sum(visit.occupancy::DECIMAL(18, 6)), opening.hour) = 1
