"""Published marts over the rate fact: summaries, currency codes and the dimension.

The period summaries group by keys that include the pair, so when they run in
the same plan as the fact they reuse its pair partitioning and need no second
shuffle.  The dimension joins a handful of codes to the hand-maintained lookup;
Spark broadcasts whichever side its size statistics show to be small and falls
back to a sort-merge join otherwise.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxloom.functions.codes import pair_label
from fxloom.functions.numeric import exact_mean, round_half_away, sql_exact_mean, sql_round
from fxloom.operators.series import FACT_CTE
from fxloom.operators.staging import DEDUP_CTE, STAGED_CTE

MONTHLY_COLUMNS = [
    "rate_month", "year_num", "month_num", "currency_pair", "base_currency", "target_currency",
    "avg_rate", "min_rate", "max_rate", "monthly_range", "trading_days", "avg_daily_change_pct",
]


def _distinct_days(day: str, last: int):
    """Number of distinct ``rate_date`` in a period whose days ``day`` numbers up to ``last``.

    Days are bits of a few integers, so a group's buffer has a fixed size and combines before a shuffle.
    """
    bit = F.expr(f"shiftleft(1L, {day}(rate_date) % 64)")
    block = F.floor(F.expr(f"{day}(rate_date)") / 64)
    words = [F.bit_count(F.coalesce(F.bit_or(F.when(block == i, bit)), F.lit(0).cast("long"))) for i in range(last // 64 + 1)]
    return reduce(add, words).cast("long")


def _period_aggregates(range_name: str, day: str, last: int) -> list:
    rate = F.col("exchange_rate")
    return [
        exact_mean(rate, 6).alias("avg_rate"),
        round_half_away(F.min(rate), 6).alias("min_rate"),
        round_half_away(F.max(rate), 6).alias("max_rate"),
        round_half_away(F.max(rate) - F.min(rate), 6).alias(range_name),
        _distinct_days(day, last).alias("trading_days"),
        exact_mean(F.col("daily_change_pct"), 4).alias("avg_daily_change_pct"),
    ]


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Average, extremes, range, trading days and mean daily move per pair and month."""
    keys = ["rate_month", "year_num", "month_num", "currency_pair", "base_currency", "target_currency"]
    return fact.groupBy(*keys).agg(*_period_aggregates("monthly_range", "dayofmonth", 31)).select(*MONTHLY_COLUMNS)


def annual_summary(fact: DataFrame) -> DataFrame:
    """The monthly summary's figures per pair and calendar year."""
    keys = ["rate_year", "year_num", "currency_pair", "base_currency", "target_currency"]
    return fact.groupBy(*keys).agg(*_period_aggregates("yearly_range", "dayofyear", 366))


def monthly_change(monthly: DataFrame) -> DataFrame:
    """Month-over-month change of each pair's average rate; missing months are skipped."""
    w = Window.partitionBy("base_currency", "target_currency").orderBy("rate_month")
    prev = F.col("prev_avg_rate")
    avg = F.col("avg_rate")
    return (
        monthly.select(
            "rate_month", "base_currency", "target_currency", "currency_pair", "avg_rate",
            F.lag("rate_month").over(w).alias("prev_month"),
            F.lag("avg_rate").over(w).alias("prev_avg_rate"),
        )
        .withColumn(
            "change_pct",
            F.when(prev > 0, round_half_away((avg - prev) / prev * F.lit(100.0), 4) + F.lit(0.0)),
        )
    )


def trend_label_counts(fact: DataFrame) -> DataFrame:
    """Days per trend label and per position label for each pair and month."""
    def days(column: str, label: str, name: str):
        return F.count_if(F.col(column) == F.lit(label)).alias(name)

    return fact.groupBy("rate_month", "base_currency", "target_currency").agg(
        days("daily_trend", "strengthening", "strengthening_days"),
        days("daily_trend", "weakening", "weakening_days"),
        days("daily_trend", "unchanged", "unchanged_days"),
        days("daily_trend", "no_data", "no_data_days"),
        days("vs_30d_avg_label", "above_average", "above_days"),
        days("vs_30d_avg_label", "below_average", "below_days"),
        days("vs_30d_avg_label", "at_average", "at_days"),
    )


def currency_codes(staged: DataFrame) -> DataFrame:
    """Every code seen as base or target, with the roles it plays.

    One scan: each row contributes its two codes, and the per-code aggregate
    is combined map-side before the shuffle, so a hot base costs nothing extra.
    """
    roles = F.explode(F.array(
        F.struct(F.col("base_currency").alias("code"), F.lit(True).alias("b"), F.lit(False).alias("t")),
        F.struct(F.col("target_currency").alias("code"), F.lit(False).alias("b"), F.lit(True).alias("t")),
    ))
    return (
        staged.select(roles.alias("r"))
        .groupBy(F.col("r.code").alias("currency_code"))
        .agg(F.bool_or("r.b").alias("as_base"), F.bool_or("r.t").alias("as_target"))
    )


def currency_dimension(codes: DataFrame, meta: DataFrame) -> DataFrame:
    """Codes with lookup attributes; exact match on the stored lookup code, defaults otherwise."""
    c = codes.select("currency_code").alias("c")
    m = meta.alias("m")
    return c.join(m, F.col("c.currency_code") == F.col("m.currency_code"), "left").select(
        F.col("c.currency_code").alias("currency_code"),
        F.coalesce(F.col("m.currency_name"), F.col("c.currency_code")).alias("currency_name"),
        F.coalesce(F.col("m.region"), F.lit("Unknown")).alias("region"),
        F.coalesce(F.col("m.currency_symbol"), F.col("c.currency_code")).alias("currency_symbol"),
        F.coalesce(F.col("m.is_major"), F.lit(False)).alias("is_major_currency"),
    )


def unknown_currencies(staged: DataFrame, meta: DataFrame) -> DataFrame:
    """Codes the lookup does not describe, with the pairs and rows that use them.

    Usage is aggregated per code first (map-side combined), and only the
    resulting one-row-per-code table meets the lookup.
    """
    code = F.explode(F.array_distinct(F.array("base_currency", "target_currency"))).alias("currency_code")
    usage = (
        staged.select("base_currency", "target_currency", code)
        .groupBy("currency_code")
        .agg(
            F.count_distinct("base_currency", "target_currency").alias("pairs"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    return usage.join(meta.select("currency_code"), "currency_code", "left_anti")


def pair_inventory(current: DataFrame, meta: DataFrame) -> DataFrame:
    """Every pair with its first and last date, observations, months and lookup coverage."""
    pairs = current.groupBy("base_currency", "target_currency").agg(
        F.min("rate_date").alias("first_date"),
        F.max("rate_date").alias("last_date"),
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct(F.trunc("rate_date", "month")).alias("months"),
    )
    known = meta.select("currency_code").distinct()
    kb = known.select(F.col("currency_code").alias("_b"))
    kt = known.select(F.col("currency_code").alias("_t"))
    return (
        pairs.join(kb, pairs["base_currency"] == kb["_b"], "left")
        .join(kt, pairs["target_currency"] == kt["_t"], "left")
        .select(
            "base_currency", "target_currency",
            pair_label(F.col("base_currency"), F.col("target_currency")).alias("currency_pair"),
            "first_date", "last_date", "observations", "months",
            (F.col("_b").isNotNull() & F.col("_t").isNotNull()).alias("in_lookup"),
        )
    )


# Oracle SQL over the stored tables, used by the tests.
MONTHLY_CTE = FACT_CTE + f""",
monthly AS (
    SELECT rate_month, year_num, month_num, currency_pair, base_currency, target_currency,
           {sql_exact_mean('exchange_rate', 6)} AS avg_rate,
           {sql_round('min(exchange_rate)', 6)} AS min_rate,
           {sql_round('max(exchange_rate)', 6)} AS max_rate,
           {sql_round('max(exchange_rate) - min(exchange_rate)', 6)} AS monthly_range,
           count(DISTINCT rate_date) AS trading_days,
           {sql_exact_mean('daily_change_pct', 4)} + 0.0 AS avg_daily_change_pct
    FROM fact
    GROUP BY rate_month, year_num, month_num, currency_pair, base_currency, target_currency
)"""

MONTHLY_SUMMARY_SQL = "WITH" + MONTHLY_CTE + "\nSELECT * FROM monthly ORDER BY rate_month, currency_pair"

ANNUAL_SUMMARY_SQL = "WITH" + FACT_CTE + f"""
SELECT rate_year, year_num, currency_pair, base_currency, target_currency,
       {sql_exact_mean('exchange_rate', 6)} AS avg_rate,
       {sql_round('min(exchange_rate)', 6)} AS min_rate,
       {sql_round('max(exchange_rate)', 6)} AS max_rate,
       {sql_round('max(exchange_rate) - min(exchange_rate)', 6)} AS yearly_range,
       count(DISTINCT rate_date) AS trading_days,
       {sql_exact_mean('daily_change_pct', 4)} + 0.0 AS avg_daily_change_pct
FROM fact
GROUP BY rate_year, year_num, currency_pair, base_currency, target_currency
"""

MONTHLY_CHANGE_SQL = "WITH" + MONTHLY_CTE + f"""
SELECT rate_month, base_currency, target_currency, currency_pair, avg_rate, prev_month, prev_avg_rate,
       CASE WHEN prev_avg_rate > 0
            THEN {sql_round('(avg_rate - prev_avg_rate) / prev_avg_rate * 100', 4)} + 0.0 END AS change_pct
FROM (SELECT *, lag(rate_month) OVER w AS prev_month, lag(avg_rate) OVER w AS prev_avg_rate
      FROM monthly WINDOW w AS (PARTITION BY base_currency, target_currency ORDER BY rate_month))
"""

TREND_LABEL_COUNTS_SQL = "WITH" + FACT_CTE + """
SELECT rate_month, base_currency, target_currency,
       count(*) FILTER (WHERE daily_trend = 'strengthening') AS strengthening_days,
       count(*) FILTER (WHERE daily_trend = 'weakening') AS weakening_days,
       count(*) FILTER (WHERE daily_trend = 'unchanged') AS unchanged_days,
       count(*) FILTER (WHERE daily_trend = 'no_data') AS no_data_days,
       count(*) FILTER (WHERE vs_30d_avg_label = 'above_average') AS above_days,
       count(*) FILTER (WHERE vs_30d_avg_label = 'below_average') AS below_days,
       count(*) FILTER (WHERE vs_30d_avg_label = 'at_average') AS at_days
FROM fact GROUP BY rate_month, base_currency, target_currency
"""

CODES_CTE = STAGED_CTE + """,
codes AS (
    SELECT currency_code, bool_or(as_base) AS as_base, bool_or(as_target) AS as_target
    FROM (SELECT base_currency AS currency_code, true AS as_base, false AS as_target FROM staged
          UNION ALL
          SELECT target_currency, false, true FROM staged)
    GROUP BY currency_code
)"""

CURRENCY_CODES_SQL = "WITH" + CODES_CTE + "\nSELECT * FROM codes"

DIMENSION_CTE = CODES_CTE + """,
dimension AS (
    SELECT c.currency_code,
           coalesce(m.currency_name, c.currency_code) AS currency_name,
           coalesce(m.region, 'Unknown') AS region,
           coalesce(m.currency_symbol, c.currency_code) AS currency_symbol,
           coalesce(m.is_major, false) AS is_major_currency
    FROM codes c LEFT JOIN currency_meta m ON c.currency_code = m.currency_code
)"""

CURRENCY_DIMENSION_SQL = "WITH" + DIMENSION_CTE + "\nSELECT * FROM dimension"

UNKNOWN_CURRENCIES_SQL = "WITH" + STAGED_CTE + """,
uses AS (
    SELECT base_currency AS currency_code, base_currency, target_currency FROM staged
    UNION ALL
    SELECT target_currency, base_currency, target_currency FROM staged WHERE target_currency <> base_currency
)
SELECT currency_code, count(DISTINCT (base_currency, target_currency)) AS pairs, count(*) AS rows
FROM uses
WHERE currency_code NOT IN (SELECT currency_code FROM currency_meta WHERE currency_code IS NOT NULL)
GROUP BY currency_code
"""

PAIR_INVENTORY_SQL = "WITH" + DEDUP_CTE + """
SELECT base_currency, target_currency, base_currency || '/' || target_currency AS currency_pair,
       min(rate_date) AS first_date, max(rate_date) AS last_date, count(*) AS observations,
       count(DISTINCT date_trunc('month', rate_date)) AS months,
       bool_and(base_currency IN (SELECT currency_code FROM currency_meta)
                AND target_currency IN (SELECT currency_code FROM currency_meta)) AS in_lookup
FROM dedup GROUP BY base_currency, target_currency
"""
