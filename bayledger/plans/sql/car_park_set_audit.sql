SELECT run_id, centre_id, array_to_string(letters, ',') AS seen,
       array_to_string(list_filter(expected, lambda x: x NOT IN letters), ',') AS missing,
       array_to_string(list_filter(letters, lambda x: x NOT IN expected), ',') AS unexpected
FROM (SELECT *, ['A', 'B', 'C', 'E', 'F'] AS expected FROM {{letter_sets}})
WHERE letters <> expected
