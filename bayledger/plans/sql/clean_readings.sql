SELECT * FROM {{readings}}
