SELECT * FROM {{stuck_counters}}
