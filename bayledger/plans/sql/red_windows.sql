SELECT * FROM {{red_windows}}
