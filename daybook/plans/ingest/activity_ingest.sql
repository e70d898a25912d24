SELECT * EXCLUDE (batch, feed, reason) FROM {{activity_entries}} WHERE reason IS NULL
