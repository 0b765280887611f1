"""Approximate aggregations using fixed-size sketches, for cases where an exact result would shuffle every value."""
