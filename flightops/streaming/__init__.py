"""Structured Streaming jobs that update tables incrementally.

Each job returns a ``DataStreamWriter``; the caller sets the trigger and starts the query. Rows may arrive days late
and must still be processed, so no job uses a watermark. Each job stores its state in its tables.
"""
