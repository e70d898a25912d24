"""Owner-configured date ranges for extraction and reporting."""
