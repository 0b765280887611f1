"""Jobs that validate source data or modify the database."""
