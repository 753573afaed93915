SELECT centre_id, lead_days, count(*) AS n_pairs, avg(error) AS bias, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse
FROM {{forecast_errors}}
GROUP BY ALL
