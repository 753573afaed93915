WITH phases AS (
    SELECT run_id, CASE WHEN landed_at < TIMESTAMPTZ '2023-10-01 00:00:00+10' THEN 'streamed'
                        WHEN landed_at < TIMESTAMPTZ '2023-10-01 12:00:00+10' THEN 'missed'
                        ELSE 'resumed' END AS phase
    FROM captures
), entries AS (
    SELECT run_id, phase, centre_id, retrieved_at, car_park, occupied, vacant, total_occupied,
           total_vacant
    FROM {{snapshots}} AS snapshots JOIN phases USING (run_id)
), hours AS (
    SELECT run_id, phase, centre_id, retrieved_at, datestamp, hour, occupancy, alert_level
    FROM {{sent_hours}} AS sent JOIN phases USING (run_id)
), compact_parking AS (
    FROM parking_history UNION SELECT * EXCLUDE (run_id, phase) FROM entries WHERE phase = 'streamed'
), compact_traffic AS (
    FROM traffic_history UNION SELECT * EXCLUDE (run_id, phase) FROM hours WHERE phase = 'streamed'
), backfill AS (
    FROM entries WHERE phase <> 'resumed'
    QUALIFY run_id = max(run_id) OVER (PARTITION BY centre_id, retrieved_at)
), catch_up AS (
    FROM hours ANTI JOIN compact_traffic USING (centre_id, retrieved_at) WHERE phase <> 'resumed'
    QUALIFY run_id = min(run_id) OVER (PARTITION BY centre_id, retrieved_at)
), parking AS (
    FROM compact_parking ANTI JOIN backfill USING (centre_id, retrieved_at)
    UNION ALL BY NAME FROM backfill
    UNION ALL BY NAME FROM entries WHERE phase = 'resumed'
), traffic AS (
    FROM compact_traffic
    UNION ALL BY NAME FROM catch_up
    UNION ALL BY NAME FROM hours WHERE phase = 'resumed'
)
SELECT 'parking' AS feed, centre_id, retrieved_at::DATE AS run_date, count(*) AS n_rows,
       count(DISTINCT retrieved_at) AS n_times, count(*) FILTER (car_park = '?') AS n_flagged,
       sum(occupied)::DOUBLE AS value_sum
FROM parking
GROUP BY ALL
UNION ALL
SELECT 'traffic', centre_id, retrieved_at::DATE, count(*), count(DISTINCT retrieved_at),
       count(*) FILTER (alert_level = 'RED'), sum(occupancy)
FROM traffic
GROUP BY ALL
