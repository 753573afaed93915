WITH fills AS (
    SELECT centre_id, isodow(retrieved_at)::INT AS weekday, car_park,
           hour(retrieved_at)::INT AS hour, list_sort(list(pct))[(count(*) + 1) // 2] AS fill_pct,
           max(pct) - min(pct) AS spread_pct
    FROM (SELECT *, (100 * occupied::HUGEINT // capacity)::INT AS pct FROM {{readings}})
    WHERE car_park <> 'D' AND hour(retrieved_at) BETWEEN 9 AND 20
    GROUP BY 1, 2, 3, 4
    HAVING count(DISTINCT retrieved_at::DATE) >= 3
), risks AS (
    SELECT centre_id, isodow(datestamp)::INT AS weekday, hour,
           (100 * count(*) FILTER (alert_level = 'RED') // count(*))::INT AS red_pct
    FROM {{newest_forecasts}}
    GROUP BY ALL
), choices AS (
    FROM fills JOIN risks USING (centre_id, weekday, hour)
)
FROM choices own
WHERE NOT EXISTS (
    FROM choices other
    WHERE other.centre_id = own.centre_id AND other.weekday = own.weekday
      AND other.fill_pct <= own.fill_pct AND other.spread_pct <= own.spread_pct
      AND other.red_pct <= own.red_pct
      AND other.fill_pct + other.spread_pct + other.red_pct
          < own.fill_pct + own.spread_pct + own.red_pct
)
