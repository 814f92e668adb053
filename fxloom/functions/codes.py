"""Currency codes, keys and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The configured bases and targets of the daily load, in request order.
DEFAULT_BASES = ("EUR", "USD", "INR")
DEFAULT_TARGETS = (
    "USD", "GBP", "JPY", "CHF", "CAD", "AUD", "CNY",
    "BRL", "SEK", "NOK", "DKK", "MXN", "SGD", "HKD",
)

# Labels the fact publishes.
TREND_LABELS = ("strengthening", "weakening", "unchanged", "no_data")
POSITION_LABELS = ("above_average", "below_average", "at_average")


def normalise_code(col: Column | str) -> Column:
    """Strip leading and trailing spaces, then upper-case (``' eur'`` -> ``'EUR'``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def rate_key(rate_date: Column, base: Column, target: Column) -> Column:
    """Surrogate key such as ``2024-01-29_EUR_USD``; NULL when any part is NULL."""
    return F.concat(rate_date.cast("string"), F.lit("_"), base, F.lit("_"), target)


def pair_label(base: Column, target: Column) -> Column:
    """Pair label such as ``EUR/USD``."""
    return F.concat(base, F.lit("/"), target)
