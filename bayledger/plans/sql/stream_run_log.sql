WITH messages AS (
    SELECT run_id, feed, if(reject_reason IS NULL, 'appended', 'failed') AS kind, NULL::INT AS pos,
           reject_reason AS detail, if(reject_reason IS NULL, n_rows, NULL) AS n_rows
    FROM {{verdicts}}
    UNION ALL
    SELECT run_id, 'parking', 'fallback', NULL, if(page_html IS NULL, 'fetch_failed', 'no_match'), NULL
    FROM captures SEMI JOIN {{letter_sets}} AS accepted USING (run_id)
    ANTI JOIN {{matches}} AS listed USING (run_id)
    UNION ALL
    SELECT run_id, 'parking', 'unknown_id', pos, region_id, NULL
    FROM {{snapshots}} WHERE car_park = '?'
    UNION ALL
    SELECT run_id, 'parking', 'set_mismatch', NULL, array_to_string(letters, ','), NULL
    FROM {{letter_sets}} WHERE letters <> ['A', 'B', 'C', 'E', 'F']
)
SELECT run_id, feed, kind, pos, centre_id, retrieved_at, detail, n_rows
FROM messages JOIN {{runs}} AS runs USING (run_id)
