"""Read-only reports. Each takes a mapping of tables by name and returns a DataFrame."""
