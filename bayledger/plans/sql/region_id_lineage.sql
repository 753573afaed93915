WITH RECURSIVE names AS (
    SELECT DISTINCT centre_id, region_id, substr(region_name, 5) AS label FROM {{matches}}
), reached AS (
    SELECT centre_id, region_id, region_id AS other FROM names
    UNION
    SELECT r.centre_id, r.region_id, b.region_id
    FROM reached AS r
    JOIN names AS a ON a.centre_id = r.centre_id AND a.region_id = r.other
    JOIN names AS b ON b.centre_id = a.centre_id AND b.label = a.label
)
SELECT r.centre_id, r.region_id, min(other) AS lineage_id, count(DISTINCT other) AS n_ids,
       count(DISTINCT label) AS n_labels
FROM reached AS r JOIN names AS n ON n.centre_id = r.centre_id AND n.region_id = r.other
GROUP BY ALL
