"""Spark batch loads, reports and streaming jobs for airport operations data."""

from flightops.session import build_session
from flightops.storage.database import Database, open_tables

__all__ = ["Database", "build_session", "open_tables"]
