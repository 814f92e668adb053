"""Values of dated amounts at the rate valid on their day.

The rate valid on a day is the latest one up to it.  Amounts are never sorted:
the distinct days on which a currency is used, at most one row per currency
and calendar day whatever the number of amounts, are merged with the rates
into one dated stream per currency that carries the last rate forward.  The
result is a lookup of the same size that amounts join by currency and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rates_valid_on(days: DataFrame, rates: DataFrame, max_age_days: int) -> DataFrame:
    """The latest rate up to each day of ``days`` (``currency``, ``day``), if at most ``max_age_days`` older.

    ``rates`` has one ``exchange_rate`` per ``currency`` and ``rate_date``.  Days without a rate are absent.
    """
    quote = F.struct("rate_date", "exchange_rate")
    stream = days.select("currency", "day", F.lit(True).alias("wanted"), F.lit(None).cast(
        "struct<rate_date date, exchange_rate double>").alias("quote")).unionByName(
        rates.select("currency", F.col("rate_date").alias("day"), F.lit(False).alias("wanted"), quote.alias("quote")))
    # On one day the rate comes before the day that wants it.
    carried = F.last("quote", ignorenulls=True).over(Window.partitionBy("currency").orderBy("day", "wanted"))
    return stream.select("currency", "day", "wanted", carried.alias("quote")).where(
        F.col("wanted") & (F.date_diff("day", "quote.rate_date") <= max_age_days)).select("currency", "day", "quote.*")


def order_value_conversion(orders: DataFrame, current: DataFrame, base: str = "EUR", max_age_days: int = 7) -> DataFrame:
    """Every order's total in ``base`` currency, at the rate valid on its day.

    ``orders`` has ``o_orderkey``, ``o_totalprice``, ``order_date`` and ``currency``; ``current`` holds current staged rates.
    Orders without a date, a currency or a valid rate stay, with nulls.
    """
    rates = current.where(F.col("base_currency") == base).select(
        F.col("target_currency").alias("currency"), "rate_date", "exchange_rate")
    days = orders.where(F.col("currency").isNotNull() & F.col("order_date").isNotNull()).select(
        "currency", F.col("order_date").alias("day")).distinct()
    lookup = rates_valid_on(days, rates, max_age_days).withColumnRenamed("day", "order_date")
    return orders.join(lookup, ["currency", "order_date"], "left").select(
        "o_orderkey", "order_date", "currency", "rate_date", "exchange_rate",
        (F.col("o_totalprice") / F.col("exchange_rate")).alias("amount_eur"))
