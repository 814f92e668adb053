"""Per-pair time series: trailing windows, the rate fact and run analysis.

A series is one ``(base_currency, target_currency)`` ordered by ``rate_date``.
Frames count observations, not calendar days, and gaps are never filled.  All
windows share one partitioning and order, so after deduplication the whole
fact is one shuffle on the pair and one sort; a series holds at most one row
per date, so a task holds at most the dates of the pairs hashed to it.
"""

from __future__ import annotations

from functools import reduce
from math import isqrt
from operator import add

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxloom.functions.codes import pair_label
from fxloom.functions.numeric import billionths, rest_part, round_half_away, sql_round, total_as_double, whole_part
from fxloom.operators.staging import DEDUP_CTE, SERIES, deduplicated_rates

ENRICHED_COLUMNS = [
    "rate_key", "rate_date", "base_currency", "target_currency", "exchange_rate", "loaded_at",
    "prev_day_rate", "rolling_7d_avg", "rolling_30d_avg", "rolling_30d_max", "rolling_30d_min",
    "rate_month", "rate_year", "year_num", "month_num",
]

FACT_COLUMNS = [
    "rate_key", "rate_date", "rate_month", "rate_year", "year_num", "month_num",
    "base_currency", "target_currency", "currency_pair", "exchange_rate", "prev_day_rate",
    "rolling_7d_avg", "rolling_30d_avg", "rolling_30d_max", "rolling_30d_min",
    "daily_change", "daily_change_pct", "volatility_30d_range", "vs_30d_avg_label",
    "daily_trend", "loaded_at",
]


def series_order() -> Window:
    return Window.partitionBy(*SERIES).orderBy("rate_date")


def _with_series_stats(current: DataFrame, short: int, long: int) -> DataFrame:
    """Enriched columns plus the rate's exact distance from its long-frame mean, times the frame's size.

    No frame is added up again for each row.  Frame sums are differences of exact
    running sums, ``cum(i) - cum(i - k)``; whole units and billionths are summed apart
    as integers, which keeps them exact without decimal arithmetic.  Extremes are
    taken over short blocks first and then over the blocks of a frame.  So are floating
    sums, which serve frames with a rate that has no exact parts; their distance is NULL.
    All windows share one partitioning and order: one shuffle, one sort.
    """
    w = series_order()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rate, units = F.col("exchange_rate"), F.col("_units")
    columns = ["rate_key", "rate_date", "base_currency", "target_currency", "exchange_rate", "loaded_at"]
    block = isqrt(long)
    in_block = [rate] + [F.lag(rate, i).over(w) for i in range(1, block)]
    base = current.select(*columns, billionths(rate).alias("_units")).select(
        *columns, "_units",
        F.lag(rate, 1).over(w).alias("prev_day_rate"),
        reduce(F.greatest, in_block).alias("_max"),
        reduce(F.least, in_block).alias("_min"),
        reduce(add, [F.coalesce(r, F.lit(0.0)) for r in in_block]).alias("_sum"),
        F.sum(F.coalesce(whole_part(units), F.lit(0))).over(running).alias("_whole"),
        F.sum(F.coalesce(rest_part(units), F.lit(0))).over(running).alias("_rest"),
        F.count_if(units.isNull()).over(running).alias("_inexact"),
        F.row_number().over(w).alias("_n"),
    )

    def over_frame(combine, column: str, k: int):
        """The last ``k`` rates combined, from whole blocks and the single rates before them."""
        blocks = [F.lag(column, i).over(w) if i else F.col(column) for i in range(0, k - block + 1, block)]
        singles = [F.lag(rate, i).over(w) if i else rate for i in range(len(blocks) * block, k)]
        return reduce(combine, blocks + singles)

    def total(a, b):
        return F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0))

    def frame(column: str, k: int):
        return F.col(column) - F.lag(column, k, 0).over(w)

    frames = (("_short", short), ("_long", long))
    base = base.select(
        *columns, "_units", "prev_day_rate",
        over_frame(F.greatest, "_max", long).alias("rolling_30d_max"),
        over_frame(F.least, "_min", long).alias("rolling_30d_min"),
        *[F.least(F.col("_n"), F.lit(k)).alias(f"{name}_count") for name, k in frames],
        *[over_frame(total, "_sum", k).alias(f"{name}_sum") for name, k in frames],
        *[frame(column, k).alias(name + column) for name, k in frames for column in ("_whole", "_rest", "_inexact")],
    )

    def mean(name: str):
        exact_sum = total_as_double(F.col(f"{name}_whole"), F.col(f"{name}_rest"))
        return F.when(F.col(f"{name}_inexact") == 0, exact_sum).otherwise(F.col(f"{name}_sum")) / F.col(f"{name}_count")

    count = F.col("_long_count").cast("long")
    whole = whole_part(units) * count - F.col("_long_whole")
    rest = rest_part(units) * count - F.col("_long_rest")
    return base.select(
        *columns, "prev_day_rate",
        mean("_short").alias("rolling_7d_avg"),
        mean("_long").alias("rolling_30d_avg"),
        "rolling_30d_max", "rolling_30d_min",
        F.trunc("rate_date", "month").alias("rate_month"),
        F.trunc("rate_date", "year").alias("rate_year"),
        F.year("rate_date").cast("long").alias("year_num"),
        F.month("rate_date").cast("long").alias("month_num"),
        # The sign is exact: a sum of billionths outweighs whole units only where both are small.
        F.when(F.col("_long_inexact") == 0, whole.cast("double") * F.lit(1e9) + rest).alias("_distance"),
    )


def enrich(current: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Previous rate, trailing means and extremes, and calendar columns per series."""
    return _with_series_stats(current, short, long).select(*ENRICHED_COLUMNS)


def enriched_rates(raw: DataFrame) -> DataFrame:
    return enrich(deduplicated_rates(raw))


def to_fact(current: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """The published rate fact over current (deduplicated) rates."""
    s = _with_series_stats(current, short, long)
    rate, prev = F.col("exchange_rate"), F.col("prev_day_rate")
    is_flat = F.col("rolling_30d_max") == F.col("rolling_30d_min")
    distance = F.coalesce("_distance", F.when(is_flat, 0.0).otherwise(rate - F.col("rolling_30d_avg")))
    position = (
        F.when(distance > 0, "above_average")
        .when(distance < 0, "below_average")
        .otherwise("at_average")
    )
    trend = (
        F.when(prev.isNull(), "no_data")
        .when(rate > prev, "strengthening")
        .when(rate < prev, "weakening")
        .otherwise("unchanged")
    )
    return s.select(
        "rate_key", "rate_date", "rate_month", "rate_year", "year_num", "month_num",
        "base_currency", "target_currency",
        pair_label(F.col("base_currency"), F.col("target_currency")).alias("currency_pair"),
        "exchange_rate", "prev_day_rate",
        "rolling_7d_avg", "rolling_30d_avg", "rolling_30d_max", "rolling_30d_min",
        round_half_away(rate - prev, 6).alias("daily_change"),
        F.when(prev > 0, round_half_away((rate - prev) / prev * F.lit(100.0), 4)).alias("daily_change_pct"),
        round_half_away(F.col("rolling_30d_max") - F.col("rolling_30d_min"), 6).alias("volatility_30d_range"),
        position.alias("vs_30d_avg_label"),
        trend.alias("daily_trend"),
        "loaded_at",
    )


def rate_fact(raw: DataFrame) -> DataFrame:
    return to_fact(deduplicated_rates(raw))


def series_gaps(current: DataFrame, min_gap_days: int = 7) -> DataFrame:
    """Consecutive observations of a pair more than ``min_gap_days`` calendar days apart."""
    prev = F.lag("rate_date").over(series_order())
    return (
        current.select("base_currency", "target_currency", prev.alias("gap_start"), F.col("rate_date").alias("gap_end"))
        .where(F.col("gap_start").isNotNull())
        .withColumn("gap_days", F.datediff("gap_end", "gap_start").cast("long"))
        .where(F.col("gap_days") > F.lit(min_gap_days))
    )


def trend_streaks(fact: DataFrame, min_length: int = 5) -> DataFrame:
    """Maximal runs of adjacent observations that all strengthen or all weaken.

    Runs are numbered with a running sum of run starts over the series window;
    the aggregation per run is keyed by the pair, so it needs no second shuffle.
    """
    w = series_order()
    trend = F.col("daily_trend")
    starts = F.coalesce(F.lag(trend).over(w) != trend, F.lit(True)).cast("int")
    runs = fact.select(
        "base_currency", "target_currency", "rate_date", "exchange_rate", "prev_day_rate", "daily_trend",
        F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_run"),
    )
    return (
        runs.where(trend.isin("strengthening", "weakening"))
        .groupBy("base_currency", "target_currency", "_run", "daily_trend")
        .agg(
            F.min("rate_date").alias("start_date"),
            F.max("rate_date").alias("end_date"),
            F.count(F.lit(1)).alias("length"),
            F.min_by("prev_day_rate", "rate_date").alias("_start_prev"),
            F.max_by("exchange_rate", "rate_date").alias("_end_rate"),
        )
        .where(F.col("length") >= F.lit(min_length))
        .select(
            "base_currency", "target_currency", "daily_trend", "start_date", "end_date", "length",
            ((F.col("_end_rate") / F.col("_start_prev") - F.lit(1.0)) * F.lit(100.0)).alias("change_pct"),
        )
    )


SMOOTHED_SCHEMA = T.StructType([
    T.StructField("rate_key", T.StringType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("target_currency", T.StringType()),
    T.StructField("rate_date", T.DateType()),
    T.StructField("exchange_rate", T.DoubleType()),
    T.StructField("ewma_rate", T.DoubleType()),
])


def smoothed_rates(current: DataFrame, alpha: float = 2.0 / 31.0) -> DataFrame:
    """Exponentially weighted moving average of each pair's rate, in date order.

    One Arrow batch per pair (a series holds at most one row per date).  The
    kernel is defined inside this function so it travels to the Python
    workers by value, without needing this package installed there.
    """
    if not 0.0 < alpha <= 1.0:
        raise ValueError("alpha must lie in (0, 1]")
    names = SMOOTHED_SCHEMA.fieldNames()

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        import numpy

        # Within a block, y_j = r^(j+1) c + a r^j sum_i x_i r^-i is one cumulative
        # sum and only block carries are sequential; blocks are short enough
        # that r^-i stays far from overflow.
        pdf = pdf.sort_values("rate_date", kind="stable")
        x_all = pdf["exchange_rate"].to_numpy(dtype="float64")
        out = numpy.empty(len(x_all), dtype="float64")
        r = 1.0 - alpha
        if len(x_all) and r <= 0.0:
            out[:] = x_all
        elif len(x_all):
            block = int(max(1, min(4096, 30.0 / -numpy.log(r))))
            carry = float(x_all[0])
            for start in range(0, len(x_all), block):
                x = x_all[start:start + block]
                j = numpy.arange(len(x), dtype="float64")
                y = r ** (j + 1.0) * carry + alpha * (r ** j) * numpy.cumsum(x * r ** (-j))
                out[start:start + len(x)] = y
                carry = float(y[-1])
        pdf["ewma_rate"] = out
        return pdf[names]

    cols = ["rate_key", "base_currency", "target_currency", "rate_date", "exchange_rate"]
    return current.select(*cols).groupBy(*SERIES).applyInPandas(smooth, SMOOTHED_SCHEMA)


# Oracle SQL over the stored tables, used by the tests.
ENRICHED_CTE = DEDUP_CTE + """,
enriched AS (
    SELECT rate_key, rate_date, base_currency, target_currency, exchange_rate, loaded_at,
           lag(exchange_rate) OVER w AS prev_day_rate,
           CAST(sum(CAST(exchange_rate AS DECIMAL(28,9))) OVER w7 AS DOUBLE) / count(exchange_rate) OVER w7
               AS rolling_7d_avg,
           CAST(sum(CAST(exchange_rate AS DECIMAL(28,9))) OVER w30 AS DOUBLE) / count(exchange_rate) OVER w30
               AS rolling_30d_avg,
           max(exchange_rate) OVER w30 AS rolling_30d_max,
           min(exchange_rate) OVER w30 AS rolling_30d_min,
           CAST(date_trunc('month', rate_date) AS DATE) AS rate_month,
           CAST(date_trunc('year', rate_date) AS DATE) AS rate_year,
           CAST(year(rate_date) AS BIGINT) AS year_num,
           CAST(month(rate_date) AS BIGINT) AS month_num,
           sum(CAST(exchange_rate AS DECIMAL(28,9))) OVER w30 AS long_sum,
           count(exchange_rate) OVER w30 AS long_count
    FROM dedup
    WINDOW w AS (PARTITION BY base_currency, target_currency ORDER BY rate_date),
           w7 AS (PARTITION BY base_currency, target_currency ORDER BY rate_date
                  ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w30 AS (PARTITION BY base_currency, target_currency ORDER BY rate_date
                   ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)"""

FACT_CTE = ENRICHED_CTE + f""",
fact AS (
    SELECT rate_key, rate_date, rate_month, rate_year, year_num, month_num,
           base_currency, target_currency, base_currency || '/' || target_currency AS currency_pair,
           exchange_rate, prev_day_rate, rolling_7d_avg, rolling_30d_avg, rolling_30d_max, rolling_30d_min,
           {sql_round('exchange_rate - prev_day_rate', 6)} + 0.0 AS daily_change,
           CASE WHEN prev_day_rate > 0
                THEN {sql_round('(exchange_rate - prev_day_rate) / prev_day_rate * 100', 4)} + 0.0
           END AS daily_change_pct,
           {sql_round('rolling_30d_max - rolling_30d_min', 6)} AS volatility_30d_range,
           CASE WHEN CAST(exchange_rate AS DECIMAL(28,9)) * long_count > long_sum THEN 'above_average'
                WHEN CAST(exchange_rate AS DECIMAL(28,9)) * long_count < long_sum THEN 'below_average'
                ELSE 'at_average' END AS vs_30d_avg_label,
           CASE WHEN prev_day_rate IS NULL THEN 'no_data'
                WHEN exchange_rate > prev_day_rate THEN 'strengthening'
                WHEN exchange_rate < prev_day_rate THEN 'weakening'
                ELSE 'unchanged' END AS daily_trend,
           loaded_at
    FROM enriched
)"""

ENRICHED_RATES_SQL = "WITH" + ENRICHED_CTE + """
SELECT rate_key, rate_date, base_currency, target_currency, exchange_rate, loaded_at, prev_day_rate,
       rolling_7d_avg, rolling_30d_avg, rolling_30d_max, rolling_30d_min,
       rate_month, rate_year, year_num, month_num
FROM enriched"""

RATE_FACT_SQL = "WITH" + FACT_CTE + "\nSELECT * FROM fact"

SERIES_GAPS_SQL = "WITH" + DEDUP_CTE + """
SELECT base_currency, target_currency, gap_start, gap_end, CAST(gap_end - gap_start AS BIGINT) AS gap_days
FROM (SELECT base_currency, target_currency,
             lag(rate_date) OVER (PARTITION BY base_currency, target_currency ORDER BY rate_date) AS gap_start,
             rate_date AS gap_end
      FROM dedup)
WHERE gap_start IS NOT NULL AND gap_end - gap_start > 7
"""

TREND_STREAKS_SQL = "WITH" + FACT_CTE + """,
marked AS (
    SELECT *, CASE WHEN lag(daily_trend) OVER w IS DISTINCT FROM daily_trend THEN 1 ELSE 0 END AS is_start
    FROM fact WINDOW w AS (PARTITION BY base_currency, target_currency ORDER BY rate_date)
),
runs AS (
    SELECT *, sum(is_start) OVER (PARTITION BY base_currency, target_currency ORDER BY rate_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM marked
)
SELECT base_currency, target_currency, daily_trend, min(rate_date) AS start_date, max(rate_date) AS end_date,
       count(*) AS length,
       (arg_max(exchange_rate, rate_date) / arg_min(prev_day_rate, rate_date) - 1) * 100 AS change_pct
FROM runs
WHERE daily_trend IN ('strengthening', 'weakening')
GROUP BY base_currency, target_currency, run, daily_trend
HAVING count(*) >= 5
"""
