SELECT * FROM {{maps}}
