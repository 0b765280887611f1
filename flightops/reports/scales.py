"""Business classification thresholds, pairing each label with its inclusive lower bound."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import when

from flightops.functions.measures import Bands, integer_divide

# Based on the unrounded percentage of seats sold.
OCCUPANCY = Bands(((90, "LLENO"), (70, "ALTA"), (50, "MEDIA")), otherwise="BAJA")

# Based on the percentage of seats sold, rounded to two decimals.
DEMAND = Bands(
    (
        (95, "COMPLETO"),
        (80, "ALTA_DEMANDA"),
        (50, "MEDIA_DEMANDA"),
        (Decimal("0.01"), "BAJA_DEMANDA"),
    ),
    otherwise="SIN_RESERVAS",
)
PROFITABILITY = Bands(
    ((80, "ALTA"), (60, "MEDIA"), (40, "BAJA")), otherwise="NO_RENTABLE"
)

# Based on a passenger's ticket count.
LOYALTY = Bands(((20, "PLATINUM"), (10, "GOLD"), (5, "SILVER")), otherwise="BRONZE")

# Display message for each demand category.
DEMAND_MESSAGES = {
    "COMPLETO": "Vuelo lleno",
    "ALTA_DEMANDA": "Alta demanda",
    "MEDIA_DEMANDA": "Demanda media",
    "BAJA_DEMANDA": "Baja demanda",
    "SIN_RESERVAS": "No hay reservas para este vuelo",
}


def occupancy_category(ticket_count: Column, capacity: Column) -> Column:
    """Return the occupancy category. Thresholds are integers, so flooring the percentage does not affect the result."""
    return OCCUPANCY.label(
        when(capacity > 0, integer_divide(ticket_count * 100, capacity))
    )
