WITH peaks AS (
    SELECT centre_id, retrieved_at::DATE AS run_date, total_occupied AS peak_total,
           retrieved_at AS peak_at
    FROM parking_history
    WHERE total_occupied >= 0
    QUALIFY row_number() OVER (
        PARTITION BY centre_id, run_date ORDER BY total_occupied DESC, retrieved_at) = 1
)
SELECT centre_id,
       row_number() OVER (
           PARTITION BY centre_id ORDER BY peak_total DESC, run_date)::INT AS day_rank,
       run_date, peak_total, peak_at
FROM peaks
QUALIFY day_rank <= 5
