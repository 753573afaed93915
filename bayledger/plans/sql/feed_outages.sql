SELECT * FROM {{feed_outages}}
