-- The regions named on each page.
SELECT run_id, (generate_subscripts(found, 1) - 1)::INT AS pos, centre_id, captured_at,
       retrieved_at, split_part(unnest(found), '"', 4) AS region_id,
       split_part(unnest(found), '"', 8) AS region_name
FROM (
    SELECT *, regexp_extract_all(
        page_html, '"parking_region_id":"([^"]+)","parking_region_name":"([A-F] - [^"]+)"') AS found
    FROM {{runs}}
)
