SELECT run_id, centre_id, retrieved_at FROM {{runs}}
