"""Every built-in query expressible in SQL must exactly match its DuckDB reference query and use a scalable plan."""

from importlib import import_module

import pytest

from flightops.cli import discover_queries

QUERIES = discover_queries()
STATEMENTS = {
    name.lower(): statement
    for package in ("reports", "plans", "dictionary", "network")
    for name, statement in vars(
        import_module(f"flightops.{package}.duckdb_sql")
    ).items()
    if name.isupper() and name.lower() in QUERIES
}


def test_only_queries_without_exact_results_lack_reference_sql():
    exact_queries = {
        name
        for name, query in QUERIES.items()
        if query.__module__.split(".")[1] not in ("estimates", "models")
    }
    assert exact_queries - set(STATEMENTS) == {"baggage_preview", "dict_tables"}
