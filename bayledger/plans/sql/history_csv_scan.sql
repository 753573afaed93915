SELECT * FROM {{csv_rows}}
