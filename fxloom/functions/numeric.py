"""Numeric helpers shared by every mart.

Two rules keep published figures stable whatever the summation order:

* Rounding is half away from zero.  ``F.round`` on a double rounds the shortest
  decimal text of the value, so ``round(1.005, 2)`` gives 1.01 although the
  double is just below 1.005.  Scaling first and rounding to an integer rounds
  the binary value itself.
* Means are exact.  Rates usually carry at most nine decimals, so they are summed
  as integers, whole units and billionths apart, and the quotient is formed in
  decimal before the single conversion to double.  A floating sum would depend
  on the order in which partitions and window frames add up; it serves only
  where a value has no such decimal.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact representation of a rate and of sums of rates: nine decimals, 19 digits before them.
EXACT_RATE = T.DecimalType(28, 9)
# Values below this size leave room for sums over 1e10 of them.
_EXACT_BELOW = 1e9
# Doubles below this size lie closer together than billionths, so at most one count of billionths stands for each.
_SINGLE_BELOW = float(2**21)
_BILLION = 1_000_000_000


def round_half_away(col: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, ties away from zero."""
    scale = float(10**places)
    scaled = col * F.lit(scale)
    nearest = F.rint(scaled)
    # ``rint`` takes ties to even; adding zero turns a negative zero into zero.
    away = F.when(F.abs(scaled - nearest) == F.lit(0.5), scaled + F.signum(scaled) * F.lit(0.5)).otherwise(nearest)
    return (away + F.lit(0.0)) / F.lit(scale)


def exact(col: Column) -> Column:
    """The rate as an exact decimal; NULL if it is larger or finer than the decimal holds."""
    decimal = col.try_cast(EXACT_RATE)
    return F.when((F.abs(col) < F.lit(_EXACT_BELOW)) & (decimal.cast("double") == col), decimal)


def billionths(col: Column) -> Column:
    """The rate as a whole number of billionths; NULL if it is larger or finer than that.

    Most rates need only floating arithmetic, which is much faster than decimals.
    """
    nearest = F.rint(col * F.lit(1e9))
    return F.when(
        F.abs(col) < F.lit(_SINGLE_BELOW), F.when(nearest / F.lit(1e9) == col, nearest.cast("long"))
    ).otherwise((exact(col) * F.lit(_BILLION)).cast("long"))


def whole_part(units: Column) -> Column:
    """Whole units in a number of billionths; sums of them and of the rest have room for 9e9 values."""
    return ((units - units % F.lit(_BILLION)) / F.lit(_BILLION)).cast("long")


def rest_part(units: Column) -> Column:
    """Billionths beyond the whole units."""
    return units % F.lit(_BILLION)


def exact_total(whole: Column, rest: Column) -> Column:
    """A sum of whole units and one of billionths as a single decimal."""
    digits = T.DecimalType(19, 0)
    return (whole.cast(digits) + rest.cast(digits) * F.lit(Decimal("0.000000001"))).cast(EXACT_RATE)


def total_as_double(whole: Column, rest: Column) -> Column:
    """The double nearest to a sum of whole units and billionths."""
    # Below 2**53 billionths both operands are exact, so the division rounds once.
    is_small = (F.abs(whole) < F.lit(4_000_000)) & (F.abs(rest) < F.lit(4_000_000 * _BILLION))
    return F.when(is_small, (whole * F.lit(_BILLION) + rest).cast("double") / F.lit(1e9)).otherwise(
        exact_total(whole, rest).cast("double"))


def exact_quotient(total: Column, count: Column, places: int | None = None) -> Column:
    """``total / count`` in decimal, optionally rounded half away from zero, as double.

    ``total`` is a decimal sum, ``count`` an integer count; NULL when the count is 0.
    The sum is narrowed to 19 integer digits and the count to 10 so that Spark
    keeps 19 decimals in the quotient; wider operands would cut it to 9, and a
    later rounding to 6 places could then round twice.
    """
    q = F.try_divide(total.cast(EXACT_RATE), count.cast(T.DecimalType(10, 0)))
    if places is not None:
        q = F.round(q, places)
    return q.cast("double")


def exact_mean(col: Column, places: int | None = None) -> Column:
    """Aggregate: mean of a double column, NULL when every value is NULL.

    Exact where every value has an exact decimal, a floating mean otherwise.
    """
    floating = F.avg(col) if places is None else round_half_away(F.avg(col), places)
    units = billionths(col)
    total = exact_total(F.sum(whole_part(units)), F.sum(rest_part(units)))
    return F.when(F.count(units) == F.count(col), exact_quotient(total, F.count(col), places)).otherwise(floating)


def is_positive_finite(col: Column) -> Column:
    """True for a rate above zero that is neither NaN nor infinite.

    Spark orders NaN above infinity, so one range test rejects both.
    """
    return (col > F.lit(0.0)) & (col < F.lit(float("inf")))


def sql_round(expr: str, places: int) -> str:
    """DuckDB text of :func:`round_half_away` (DuckDB's ``round`` on a double)."""
    return f"round({expr}, {places})"


def sql_exact_mean(expr: str, places: int | None = None) -> str:
    """DuckDB text of :func:`exact_mean`, aggregate form.

    DuckDB divides decimals in floating point, so the rounded form works in
    integer units of 1e-9 and rounds half away from zero by integer division.
    """
    total = f"sum(CAST({expr} AS DECIMAL(28,9)))"
    if places is None:
        return f"(CAST({total} AS DOUBLE) / count({expr}))"
    units = f"CAST({total} * 1000000000 AS HUGEINT)"
    n = f"CAST(count({expr}) AS HUGEINT) * 1000000000"
    scaled = f"({units} * {10**places})"
    q = f"((2 * {scaled} + sign({units}) * {n}) // (2 * {n}))"
    return f"(CAST({q} AS DOUBLE) / {float(10**places)})"
