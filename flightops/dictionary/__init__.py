"""Data dictionary combining schema metadata with profiling statistics from the stored data."""
