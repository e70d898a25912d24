"""Rule-based spending categorisation and rule maintenance."""
