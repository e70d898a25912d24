"""Export and import tables as CSV and JSON files."""
