"""Staging: validity filter, code normalisation, surrogate keys and deduplication.

``staged_rates`` is the cleaning projection every mart starts from.
``deduplicated_rates`` keeps one current row per rate key and leaves whole
series in one task each, so that the series windows need no shuffle of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxloom.functions.codes import DEFAULT_BASES, normalise_code, rate_key
from fxloom.functions.numeric import exact_mean, is_positive_finite, sql_exact_mean

STAGED_COLUMNS = ["rate_date", "base_currency", "target_currency", "exchange_rate", "loaded_at", "rate_key"]
SERIES = ["base_currency", "target_currency"]


def validity(raw: DataFrame) -> Column:
    """TRUE for a row the marts may use: a date and a finite rate above zero."""
    return raw["rate_date"].isNotNull() & is_positive_finite(raw["exchange_rate"])


def staged_rates(raw: DataFrame) -> DataFrame:
    """Valid raw rows with trimmed, upper-cased codes and the rate key; repeats stay."""
    base = normalise_code("base_currency")
    target = normalise_code("target_currency")
    return raw.where(validity(raw)).select(
        "rate_date",
        base.alias("base_currency"),
        target.alias("target_currency"),
        "exchange_rate",
        "loaded_at",
        rate_key(F.col("rate_date"), base, target).alias("rate_key"),
    )


def staging_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows the validity filter drops, with the first reason that applies."""
    rate = F.col("exchange_rate")
    reason = (
        F.when(F.col("rate_date").isNull(), "null_date")
        .when(rate.isNull(), "null_rate")
        .when(F.isnan(rate) | (F.abs(rate) == F.lit(float("inf"))), "non_finite")
        .otherwise("not_positive")
    )
    return raw.where(~F.coalesce(validity(raw), F.lit(False))).select(
        "rate_date", "base_currency", "target_currency", "exchange_rate", "loaded_at",
        reason.alias("reason"),
    )


def current_versions(staged: DataFrame, *together: str) -> DataFrame:
    """One row per rate key: latest ``loaded_at``, then largest rate.

    Rows are shuffled once, by the columns ``together`` (by default the pair), which must be part of the
    key.  The aggregation by key and later steps by pair, or by whatever ``together`` names, run on that
    partitioning.  Nothing is sorted before the shuffle, where a task holds as many rows as its input split.
    """
    latest = F.max(F.struct("loaded_at", "exchange_rate")).alias("_v")
    return (
        staged.select("rate_date", *SERIES, "exchange_rate", "loaded_at").repartition(*(together or SERIES))
        .groupBy(*SERIES, "rate_date").agg(latest)
        .select(
            "rate_date", "base_currency", "target_currency",
            F.col("_v.exchange_rate").alias("exchange_rate"), F.col("_v.loaded_at").alias("loaded_at"),
            rate_key(F.col("rate_date"), F.col("base_currency"), F.col("target_currency")).alias("rate_key"),
        )
    )


def deduplicated_rates(raw: DataFrame, *together: str) -> DataFrame:
    """The current staged rate of every rate key, with rows of equal ``together`` (the pair) in one task."""
    return current_versions(staged_rates(raw), *together).select(*STAGED_COLUMNS)


def rates_as_known_at(raw: DataFrame, known_at: dt.datetime) -> DataFrame:
    """Current rates as they stood at load time ``known_at``."""
    staged = staged_rates(raw).where(F.col("loaded_at") <= F.lit(known_at))
    return current_versions(staged).select(*STAGED_COLUMNS)


def month_end_restatements(raw: DataFrame, close_day: int = 6) -> DataFrame:
    """Months whose average rate changed after they were reported.

    A month is reported from the rows loaded before day ``close_day`` of the next month.  One aggregation
    by key yields both states of a rate, as reported and as now known, so late copies and corrections
    collapse before the shuffle; a second one by pair and month compares them.
    """
    close = F.date_add(F.add_months(F.trunc("rate_date", "month"), 1), close_day - 1).cast("timestamp_ntz")
    version = F.struct("loaded_at", "exchange_rate")
    states = staged_rates(raw).groupBy("rate_date", *SERIES).agg(
        F.max(version)["exchange_rate"].alias("current"),
        F.max(F.when(F.col("loaded_at") < close, version))["exchange_rate"].alias("reported"))
    return (
        states.groupBy(F.trunc("rate_date", "month").alias("rate_month"), *SERIES)
        .agg(F.count("reported").alias("reported_days"), F.count("current").alias("current_days"),
             F.count_if(F.col("reported") != F.col("current")).alias("changed_days"),
             exact_mean(F.col("reported")).alias("reported_avg_rate"), exact_mean(F.col("current")).alias("current_avg_rate"))
        .where((F.col("reported_days") > 0) & ((F.col("current_days") > F.col("reported_days")) | (F.col("changed_days") > 0)))
    )


def rate_revisions(raw: DataFrame) -> DataFrame:
    """Keys loaded with more than one distinct rate, with first and latest value."""
    staged = staged_rates(raw)
    first = F.min(F.struct("loaded_at", "exchange_rate"))
    latest = F.max(F.struct("loaded_at", "exchange_rate"))
    return (
        staged.groupBy("rate_key", "rate_date", "base_currency", "target_currency")
        .agg(
            F.count_distinct("exchange_rate").alias("versions"),
            first.alias("_first"),
            latest.alias("_latest"),
        )
        .where(F.col("versions") > 1)
        .select(
            "rate_key", "rate_date", "base_currency", "target_currency", "versions",
            F.col("_first.exchange_rate").alias("first_rate"),
            F.col("_first.loaded_at").alias("first_loaded_at"),
            F.col("_latest.exchange_rate").alias("latest_rate"),
            F.col("_latest.loaded_at").alias("latest_loaded_at"),
            ((F.col("_latest.exchange_rate") - F.col("_first.exchange_rate"))
             / F.col("_first.exchange_rate") * F.lit(100.0)).alias("change_pct"),
        )
    )


def late_rate_rows(raw: DataFrame, min_days: int = 3) -> DataFrame:
    """Stored rows loaded at least ``min_days`` whole days after their rate date began."""
    lateness = F.datediff(F.to_date("loaded_at"), F.col("rate_date")).cast("long")
    return (
        raw.where(F.col("rate_date").isNotNull())
        .withColumn("lateness_days", lateness)
        .where(F.col("lateness_days") >= F.lit(min_days))
    )


def load_audit_counts(raw: DataFrame) -> DataFrame:
    """Row counts of the raw table in total and per rate date, with base spellings.

    One ``rollup`` over one scan: the grand-total row is told apart from the
    NULL-date group by ``grouping``.
    """
    return (
        raw.rollup("rate_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("base_currency").alias("bases"),
            F.grouping("rate_date").alias("_total"),
        )
        .select(
            F.when(F.col("_total") == 1, F.lit("table")).otherwise(F.lit("date")).alias("scope"),
            F.when(F.col("_total") == 1, F.lit(None)).otherwise(F.col("rate_date")).cast("date").alias("rate_date"),
            "rows",
            "bases",
        )
    )


def remaining_bases(raw: DataFrame) -> DataFrame:
    """Stored base spellings with their row counts."""
    return raw.groupBy("base_currency").agg(F.count(F.lit(1)).alias("rows"))


def missing_load_dates(raw: DataFrame, bases: tuple[str, ...] = DEFAULT_BASES) -> DataFrame:
    """Dates holding staged rows on which a configured base has none.

    One aggregation per date collects which configured bases are present (at
    most ``len(bases)`` values per date), so no pairing of dates with bases is
    ever shuffled.
    """
    staged = staged_rates(raw)
    wanted = F.array(*[F.lit(b) for b in bases])
    present = F.collect_set(F.when(F.col("base_currency").isin(*bases), F.col("base_currency")))
    return (
        staged.groupBy("rate_date")
        .agg(present.alias("_present"))
        .select("rate_date", F.explode(F.array_except(wanted, F.col("_present"))).alias("base_currency"))
    )


# Oracle SQL over the stored tables, used by the tests.
STAGED_CTE = """
staged AS (
    SELECT rate_date,
           upper(trim(base_currency, ' ')) AS base_currency,
           upper(trim(target_currency, ' ')) AS target_currency,
           exchange_rate,
           loaded_at,
           CAST(rate_date AS VARCHAR) || '_' || upper(trim(base_currency, ' '))
               || '_' || upper(trim(target_currency, ' ')) AS rate_key
    FROM fx_rates
    WHERE rate_date IS NOT NULL AND exchange_rate > 0 AND isfinite(exchange_rate)
)"""

DEDUP_CTE = STAGED_CTE + """,
dedup AS (
    SELECT rate_date, base_currency, target_currency, exchange_rate, loaded_at, rate_key
    FROM (SELECT *, row_number() OVER (PARTITION BY rate_key
                                       ORDER BY loaded_at DESC, exchange_rate DESC) AS rn
          FROM staged)
    WHERE rn = 1
)"""

STAGED_RATES_SQL = "WITH" + STAGED_CTE + "\nSELECT * FROM staged"

DEDUPLICATED_RATES_SQL = "WITH" + DEDUP_CTE + "\nSELECT * FROM dedup"

STAGING_REJECTS_SQL = """
SELECT rate_date, base_currency, target_currency, exchange_rate, loaded_at,
       CASE WHEN rate_date IS NULL THEN 'null_date'
            WHEN exchange_rate IS NULL THEN 'null_rate'
            WHEN NOT isfinite(exchange_rate) THEN 'non_finite'
            ELSE 'not_positive' END AS reason
FROM fx_rates
WHERE NOT coalesce(rate_date IS NOT NULL AND exchange_rate > 0 AND isfinite(exchange_rate), false)
"""

RATE_REVISIONS_SQL = "WITH" + STAGED_CTE + """
SELECT rate_key, rate_date, base_currency, target_currency,
       count(DISTINCT exchange_rate) AS versions,
       arg_min(exchange_rate, (loaded_at, exchange_rate)) AS first_rate,
       min(loaded_at) AS first_loaded_at,
       arg_max(exchange_rate, (loaded_at, exchange_rate)) AS latest_rate,
       max(loaded_at) AS latest_loaded_at,
       (arg_max(exchange_rate, (loaded_at, exchange_rate)) - arg_min(exchange_rate, (loaded_at, exchange_rate)))
           / arg_min(exchange_rate, (loaded_at, exchange_rate)) * 100 AS change_pct
FROM staged
GROUP BY rate_key, rate_date, base_currency, target_currency
HAVING count(DISTINCT exchange_rate) > 1
"""

LATE_RATE_ROWS_SQL = """
SELECT rate_date, base_currency, target_currency, exchange_rate, loaded_at,
       CAST(date_diff('day', rate_date, CAST(loaded_at AS DATE)) AS BIGINT) AS lateness_days
FROM fx_rates
WHERE rate_date IS NOT NULL AND date_diff('day', rate_date, CAST(loaded_at AS DATE)) >= 3
"""

LOAD_AUDIT_COUNTS_SQL = """
SELECT 'table' AS scope, CAST(NULL AS DATE) AS rate_date, count(*) AS rows,
       count(DISTINCT base_currency) AS bases
FROM fx_rates
UNION ALL
SELECT 'date', rate_date, count(*), count(DISTINCT base_currency)
FROM fx_rates GROUP BY rate_date
"""

REMAINING_BASES_SQL = """
SELECT base_currency, count(*) AS rows FROM fx_rates GROUP BY base_currency
"""

MISSING_LOAD_DATES_SQL = "WITH" + STAGED_CTE + """
SELECT d.rate_date, b.base_currency
FROM (SELECT DISTINCT rate_date FROM staged) d,
     (VALUES ('EUR'), ('USD'), ('INR')) b(base_currency)
WHERE NOT EXISTS (SELECT 1 FROM staged s
                  WHERE s.rate_date = d.rate_date AND s.base_currency = b.base_currency)
"""

RATES_AS_KNOWN_AT_SQL = "WITH" + STAGED_CTE + """
SELECT rate_date, base_currency, target_currency, exchange_rate, loaded_at, rate_key
FROM (SELECT *, row_number() OVER (PARTITION BY rate_key ORDER BY loaded_at DESC, exchange_rate DESC) AS rn
      FROM staged WHERE loaded_at <= TIMESTAMP '2024-01-01 00:00:00')
WHERE rn = 1
"""

MONTH_END_RESTATEMENTS_SQL = f"""
WITH staged AS ({STAGED_RATES_SQL}),
known AS (
    SELECT *, CAST(date_trunc('month', rate_date) AS DATE) AS rate_month,
           loaded_at < date_trunc('month', rate_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS in_time
    FROM staged),
latest AS (
    SELECT rate_month, rate_date, base_currency, target_currency, exchange_rate FROM known
    QUALIFY row_number() OVER (PARTITION BY rate_key ORDER BY loaded_at DESC, exchange_rate DESC) = 1),
reported AS (
    SELECT rate_date, base_currency, target_currency, exchange_rate AS reported_rate FROM known WHERE in_time
    QUALIFY row_number() OVER (PARTITION BY rate_key ORDER BY loaded_at DESC, exchange_rate DESC) = 1)
SELECT rate_month, base_currency, target_currency, count(reported_rate) AS reported_days, count(*) AS current_days,
       count(*) FILTER (reported_rate <> exchange_rate) AS changed_days,
       {sql_exact_mean("reported_rate")} AS reported_avg_rate, {sql_exact_mean("exchange_rate")} AS current_avg_rate
FROM latest LEFT JOIN reported USING (rate_date, base_currency, target_currency)
GROUP BY ALL
HAVING count(reported_rate) > 0 AND (count(*) > count(reported_rate) OR count(*) FILTER (reported_rate <> exchange_rate) > 0)"""
