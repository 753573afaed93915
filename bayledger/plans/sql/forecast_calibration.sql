WITH pairs AS (
    SELECT centre_id, occupancy, actual,
           datestamp >= (SELECT max(retrieved_at)::DATE - 6 FROM parking_history) AS is_test
    FROM {{day_ahead_forecasts}} AS f JOIN {{actuals}} AS a USING (centre_id, hour_start)
), fitted AS (
    SELECT centre_id, regr_slope(actual, occupancy) AS slope,
           regr_intercept(actual, occupancy) AS intercept
    FROM pairs WHERE NOT is_test GROUP BY ALL HAVING count(DISTINCT occupancy) >= 2
)
SELECT centre_id, count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test,
       slope, intercept, avg(abs(occupancy - actual)) FILTER (is_test) AS raw_mae,
       avg(abs(intercept + slope * occupancy - actual)) FILTER (is_test) AS calibrated_mae
FROM pairs JOIN fitted USING (centre_id)
GROUP BY ALL
