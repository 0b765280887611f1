"""Parameters for the preset queries in each package's ``queries`` module.

The clock is fixed so that query results are reproducible. The jobs themselves take the current time as an
argument.
"""

from datetime import date, datetime

CLOCK = datetime(2025, 1, 15)
TODAY = CLOCK.date()

AIRLINE_ID = 1
YEAR = (date(2024, 1, 1), date(2024, 12, 31))
LOOKBACK_DAYS = 30
FREQUENT_FLYER_MINIMUM = 3
REBOOKING_START = datetime(2024, 12, 1)
LEARN_BEFORE = date(2024, 12, 15)
ARCHIVE_BEFORE = date(2024, 12, 1)
