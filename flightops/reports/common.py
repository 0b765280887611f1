"""Shared report helpers.

Fact tables are aggregated before joins, so a hot flight or passenger key is reduced to one row before the shuffle.
Ticket counts include all tickets, regardless of status.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from flightops.functions.measures import null_to_zero
from flightops.operators.batch import is_broadcastable
from flightops.operators.groups import KeyDistribution, salted_join
from flightops.storage.database import Tables

ROUTE = ("origen_id", "destino_id")

# Cache the passenger key distribution of each open ticket table so that reports do not each recompute its hot keys.
_passenger_distribution_cache: WeakKeyDictionary[DataFrame, KeyDistribution] = (
    WeakKeyDictionary()
)


def prepare_lookup(
    table: DataFrame, key: str, *columns: Column | str, **aliases: str
) -> DataFrame:
    """Select ``id`` as the join key ``key``, along with ``columns`` and any ``aliases`` given as ``new="old"``."""
    return table.select(
        col("id").alias(key),
        *columns,
        *(col(old).alias(new) for new, old in aliases.items()),
    )


def flights(tables: Tables) -> DataFrame:
    """Return flights with the id and airport columns renamed to ``vuelo_id``, ``origen_id`` and ``destino_id``."""
    column_mapping = {
        "id": "vuelo_id",
        "aeropuerto_origen_id": "origen_id",
        "aeropuerto_destino_id": "destino_id",
    }
    return tables["vuelo"].drop("creado_en").withColumnsRenamed(column_mapping)


def count_tickets_by(tables: Tables, key: str) -> DataFrame:
    """Group tickets by ``key`` and return each group's count as ``tickets``."""
    return tables["ticket_aereo"].groupBy(key).agg(count("*").alias("tickets"))


def flight_loads(tables: Tables) -> DataFrame:
    """Return ``flights`` with each flight's ticket count as ``tickets``."""
    flights_with_counts = flights(tables).join(
        count_tickets_by(tables, "vuelo_id"), "vuelo_id", "left"
    )
    return flights_with_counts.withColumn("tickets", null_to_zero("tickets"))


def with_airline_name(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the airline's name as ``aerolinea``, dropping rows with an unknown airline."""
    return df.join(
        prepare_lookup(tables["aerolinea"], "aerolinea_id", aerolinea="nombre"),
        "aerolinea_id",
    )


def with_airports(df: DataFrame, tables: Tables, label_column: str) -> DataFrame:
    """Add the airports' ``label_column`` as ``origen`` and ``destino``, dropping rows with an unknown airport."""
    airports = tables["aeropuerto"]
    with_origin = df.join(
        prepare_lookup(airports, "origen_id", origen=label_column), "origen_id"
    )
    return with_origin.join(
        prepare_lookup(airports, "destino_id", destino=label_column), "destino_id"
    )


def with_passenger(
    df: DataFrame,
    passengers: DataFrame,
    tables: Tables,
    salt_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``passengers`` on ``pasajero_id`` to tickets, or to ticket-related rows that vary in ``salt_column``.

    The join is skewed because the group-booking placeholder holds a large share of all tickets. Unless ``passengers``
    can be broadcast, that key is salted, as is any other passenger key with more than one task's share of the tickets.
    """
    if is_broadcastable(passengers):
        return df.join(passengers, "pasajero_id", how)
    tickets = tables["ticket_aereo"]
    if tickets not in _passenger_distribution_cache:
        _passenger_distribution_cache[tickets] = KeyDistribution.measure(
            tickets, ["pasajero_id"]
        )
    return salted_join(
        df, passengers, _passenger_distribution_cache[tickets], salt_column, how
    )


def checked_in_passengers(tables: Tables) -> DataFrame:
    """Return the ``pasajero_id`` of each checked-in passenger, with ``checked_in`` set to true."""
    return prepare_lookup(
        tables["pasajero"].filter(col("check_in") == 1),
        "pasajero_id",
        lit(True).alias("checked_in"),
    )


def with_check_in(tickets: DataFrame, tables: Tables, salt_column: str) -> DataFrame:
    """Add ``checked_in``: true if the passenger has checked in, else null. Check-in is per passenger, not per ticket."""
    return with_passenger(
        tickets, checked_in_passengers(tables), tables, salt_column, "left"
    )
