WITH shifted AS (
    SELECT *, unnest(range(-3, 4))::INT AS shift_hours FROM {{newest_forecasts}}
), scores AS (
    SELECT f.centre_id, shift_hours, count(*) AS n_pairs,
           CASE WHEN max(occupancy) > min(occupancy) AND max(actual) > min(actual) + 1e-12
                THEN corr(occupancy, actual) END AS correlation
    FROM shifted AS f
    JOIN {{actuals}} AS a
      ON a.centre_id = f.centre_id AND a.hour_start = f.hour_start + to_hours(shift_hours)
    GROUP BY ALL
    HAVING count(*) >= 24
)
SELECT *, correlation IS NOT NULL AND row_number() OVER (
           PARTITION BY centre_id ORDER BY round(correlation, 6) DESC NULLS LAST, shift_hours
       ) = 1 AS is_best
FROM scores
