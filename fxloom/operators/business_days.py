"""Coverage of rate series against the business-day calendar.

Rates exist for Mondays to Fridays other than 1 January, Good Friday, Easter
Monday, 1 May, 25 and 26 December.  The calendar numbers the business days of
the rates' whole span, so that missing days are counted and merged by
position; no row is made for a day on which a pair has no rate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxloom.functions.codes import DEFAULT_BASES, DEFAULT_TARGETS
from fxloom.operators.staging import SERIES

_CALENDAR = "rate_date date, is_business boolean, position bigint"


def easter_sunday(year: int) -> dt.date:
    """Easter of the Gregorian calendar: the Sunday after the first full moon of spring."""
    century, golden = year // 100, year % 19
    # Days from 21 March to the full moon, with the calendar's century corrections.
    moon = (19 * golden + century - century // 4 - (century - (century + 8) // 25 + 1) // 3 + 15) % 30
    moon -= (golden + 11 * moon) // 319
    full_moon = dt.date(year, 3, 22) + dt.timedelta(moon - 1)
    return full_moon + dt.timedelta(7 - (full_moon.weekday() + 1) % 7)


def is_business_day(day: dt.date) -> bool:
    if day.weekday() > 4 or (day.month, day.day) in {(1, 1), (5, 1), (12, 25), (12, 26)}:
        return False
    return (day - easter_sunday(day.year)).days not in (-2, 1)


def calendar_of(current: DataFrame) -> list[tuple[dt.date, bool, int]]:
    """Every day from the earliest to the latest rate, whether it is a business day, and how many come before it."""
    first, last = current.agg(F.min("rate_date"), F.max("rate_date")).first()
    rows, position = [], 0
    for n in range((last - first).days + 1 if first else 0):
        day = first + dt.timedelta(n)
        rows.append((day, is_business_day(day), position))
        position += is_business_day(day)
    return rows


def pair_coverage_by_month(current: DataFrame) -> DataFrame:
    """Expected, observed and missing business days of every pair in every month.

    Missing days lie before the pair's first rate, after its last one, or in a gap between.
    """
    rows = calendar_of(current)
    days = current.sparkSession.createDataFrame(rows, _CALENDAR)
    months = {}
    for day, business, position in rows:
        if business:
            start, n = months.get(day.replace(day=1), (position, 0))
            months[day.replace(day=1)] = (start, n + 1)
    observed = (
        current.join(days, "rate_date").groupBy(*SERIES, F.trunc("rate_date", "month").alias("rate_month"))
        .agg(F.count_if("is_business").alias("n"), F.min("position").alias("first"),
             # Business days up to and including the date.
             F.max(F.col("position") + F.col("is_business").cast("int")).alias("last"))
    )
    pairs = observed.groupBy(*SERIES).agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("rate_month", "n"))).alias("seen"))
    # Months as two maps, so that each pair lists its own months without a join.
    starts, lengths = (F.create_map(*[F.lit(x) for m, v in months.items() for x in (m, v[i])]) for i in (0, 1))
    per_month = pairs.select(*SERIES, "first", "last", "seen", F.explode(starts).alias("rate_month", "start")).withColumn(
        "expected_days", F.element_at(lengths, F.col("rate_month")))
    end = F.col("start") + F.col("expected_days")
    before = F.least(F.greatest(F.col("first") - F.col("start"), F.lit(0)), "expected_days")
    after = F.least(F.greatest(end - F.col("last"), F.lit(0)), "expected_days")
    seen = F.coalesce(F.try_element_at("seen", "rate_month"), F.lit(0))
    return per_month.select(
        "rate_month", *SERIES, "expected_days", seen.alias("observed_days"), before.alias("days_before_start"),
        after.alias("days_after_end"), (F.col("expected_days") - seen - before - after).alias("gap_days"))


def missing_rate_requests(current: DataFrame, bases: tuple[str, ...] = DEFAULT_BASES,
                          targets: tuple[str, ...] = DEFAULT_TARGETS) -> DataFrame:
    """Range requests that would fetch every missing rate of the configured pairs exactly once.

    The days between two successive rates of a pair are a hole, as are those before its first and after
    its last rate.  Holes of one base over the same days share a request.
    """
    spark = current.sparkSession
    days = [(position, day) for day, business, position in calendar_of(current) if business]
    business = spark.createDataFrame(days, "position bigint, rate_date date")
    present = current.where(F.col("base_currency").isin(*bases) & F.col("target_currency").isin(*targets)).join(
        business, "rate_date").select(*SERIES, "position")
    # Every configured pair is bounded by the days before and after the calendar, even if it was never quoted.
    bounds = spark.createDataFrame([(b, t, at) for b in bases for t in targets if b != t for at in (-1, len(days))],
                                   "base_currency string, target_currency string, position bigint")
    series = Window.partitionBy(*SERIES).orderBy("position")
    holes = (
        present.unionByName(bounds)
        .select(*SERIES, (F.lag("position").over(series) + 1).alias("first"), (F.col("position") - 1).alias("last"))
        .where(F.col("first") <= F.col("last"))
    )
    requests = holes.groupBy("base_currency", "first", "last").agg(
        F.array_sort(F.collect_list("target_currency")).alias("missing_targets"))
    return (
        requests.join(business.select(F.col("position").alias("first"), F.col("rate_date").alias("range_start")), "first")
        .join(business.select(F.col("position").alias("last"), F.col("rate_date").alias("range_end")), "last")
        .select("base_currency", "range_start", "range_end", "missing_targets",
                ((F.col("last") - F.col("first") + 1) * F.size("missing_targets")).alias("missing_rates"))
    )


_CALENDAR_SQL = """
current_rates AS (
    SELECT DISTINCT CAST(rate_date AS DATE) AS rate_date, upper(trim(base_currency)) AS base_currency,
           upper(trim(target_currency)) AS target_currency
    FROM fx_rates WHERE rate_date IS NOT NULL AND exchange_rate > 0 AND isfinite(exchange_rate)),
easter (good_friday) AS (
    VALUES (DATE '2021-04-02'), (DATE '2022-04-15'), (DATE '2023-04-07'), (DATE '2024-03-29'), (DATE '2025-04-18'), (DATE '2026-04-03')),
days AS (
    SELECT CAST(d AS DATE) AS day
    FROM (SELECT unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY)) AS d FROM current_rates)
    WHERE isodow(d) < 6 AND strftime(d, '%m-%d') NOT IN ('01-01', '05-01', '12-25', '12-26')
      AND CAST(d AS DATE) NOT IN (SELECT good_friday FROM easter UNION ALL SELECT good_friday + 3 FROM easter))"""

#: One row per pair and business day; valid for rates from 2021 to 2026.
PAIR_COVERAGE_BY_MONTH_SQL = f"""
WITH {_CALENDAR_SQL},
pairs AS (SELECT base_currency, target_currency, min(rate_date) AS first, max(rate_date) AS last FROM current_rates GROUP BY ALL),
cells AS (
    SELECT p.*, d.day, r.rate_date IS NOT NULL AS seen
    FROM pairs p CROSS JOIN days d
    LEFT JOIN current_rates r ON r.rate_date = d.day AND r.base_currency = p.base_currency AND r.target_currency = p.target_currency)
SELECT CAST(date_trunc('month', day) AS DATE) AS rate_month, base_currency, target_currency, count(*) AS expected_days,
       count(*) FILTER (seen) AS observed_days, count(*) FILTER (day < first) AS days_before_start,
       count(*) FILTER (day > last) AS days_after_end, count(*) FILTER (NOT seen AND day BETWEEN first AND last) AS gap_days
FROM cells GROUP BY ALL"""

MISSING_RATE_REQUESTS_SQL = f"""
WITH {_CALENDAR_SQL},
numbered AS (SELECT day, row_number() OVER (ORDER BY day) AS position FROM days),
wanted AS (
    SELECT b AS base_currency, t AS target_currency
    FROM (SELECT unnest(['{"', '".join(DEFAULT_BASES)}']) AS b), (SELECT unnest(['{"', '".join(DEFAULT_TARGETS)}']) AS t)
    WHERE b <> t),
missing AS (
    SELECT *, position - row_number() OVER (PARTITION BY base_currency, target_currency ORDER BY position) AS run
    FROM wanted CROSS JOIN numbered
    WHERE NOT EXISTS (SELECT 1 FROM current_rates r WHERE r.rate_date = day AND r.base_currency = wanted.base_currency
                      AND r.target_currency = wanted.target_currency)),
holes AS (
    SELECT base_currency, target_currency, min(day) AS range_start, max(day) AS range_end, count(*) AS n
    FROM missing GROUP BY base_currency, target_currency, run)
SELECT base_currency, range_start, range_end, list(target_currency ORDER BY target_currency) AS missing_targets,
       CAST(sum(n) AS BIGINT) AS missing_rates
FROM holes GROUP BY base_currency, range_start, range_end"""
