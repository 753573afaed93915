-- The good lines of the archived CSV histories, typed.
WITH lines AS (
    SELECT centre_id, feed, unnest(regexp_split_to_array(content, '\r?\n')) || ',' AS line
    FROM history_files
), split AS (
    SELECT centre_id, feed, list_transform(
        regexp_extract_all(line, '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
        lambda x: nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
    FROM lines
    WHERE regexp_full_match(line, '(("([^"]|"")*"|[^",][^,]*|),)+')
), stamped AS (
    SELECT * FROM split WHERE try_cast(f[1] AS TIMESTAMP_S)::VARCHAR = f[1] AND len(f[1]) = 19
)
SELECT centre_id, feed, f[1]::TIMESTAMP AS retrieved_at, f[2] AS car_park,
       f[3]::BIGINT AS occupied, f[4]::BIGINT AS vacant,
       f[5]::BIGINT AS total_occupied, f[6]::BIGINT AS total_vacant
FROM stamped
WHERE feed = 'parking' AND len(f) = 6
  AND len(list_filter(f[3:6], lambda x: NOT regexp_full_match(x, '[+-]?\d+'))) = 0
UNION ALL BY NAME
SELECT centre_id, feed, f[1]::TIMESTAMP AS retrieved_at, f[2]::DATE AS datestamp,
       f[3]::INT AS hour, f[4]::DOUBLE AS occupancy, f[5] AS alert_level
FROM stamped
WHERE feed = 'traffic' AND len(f) = 5
  AND try_cast(f[2] AS DATE)::VARCHAR IS NOT DISTINCT FROM f[2]
  AND regexp_full_match(f[3], '[+-]?\d+') IS NOT FALSE
  AND regexp_full_match(f[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') IS NOT FALSE
