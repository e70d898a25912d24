"""Parse raw responses into typed rows and quarantine invalid records."""
