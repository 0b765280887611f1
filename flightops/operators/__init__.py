"""Reusable DataFrame transformations that are independent of the airport schema."""
