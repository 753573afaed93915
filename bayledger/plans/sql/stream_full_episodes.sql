SELECT * FROM {{full_episodes}}
