"""Data-quality checks over the raw table, staged rates and published marts.

A check returns its failing rows and passes when there are none.  Every count
is a global aggregate combined map-side, so a check costs one pass over its
relation and returns one row whatever the data size; only the uniqueness
checks shuffle, on the checked column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.functions.codes import DEFAULT_BASES, POSITION_LABELS, TREND_LABELS
from fxloom.functions.numeric import round_half_away, sql_round
from fxloom.operators import marts, series, staging

RAW, STAGED, FACT, DIMENSION, MONTHLY = (
    "fx_rates", "staged_rates", "rate_fact", "currency_dimension", "monthly_summary",
)

NOT_NULL = [
    (RAW, "rate_date"), (RAW, "base_currency"), (RAW, "target_currency"), (RAW, "exchange_rate"),
    (STAGED, "rate_key"), (STAGED, "rate_date"), (STAGED, "base_currency"),
    (FACT, "rate_key"), (FACT, "exchange_rate"), (FACT, "base_currency"),
    (DIMENSION, "currency_code"),
    (MONTHLY, "avg_rate"),
]
UNIQUE = [(STAGED, "rate_key"), (FACT, "rate_key"), (DIMENSION, "currency_code")]
ACCEPTED = [
    (RAW, "base_currency", DEFAULT_BASES),
    (STAGED, "base_currency", DEFAULT_BASES),
    (FACT, "base_currency", DEFAULT_BASES),
    (FACT, "daily_trend", TREND_LABELS),
    (FACT, "vs_30d_avg_label", POSITION_LABELS),
]


@dataclass(frozen=True)
class Relations:
    """The relations the checks read, keyed by their published names."""

    raw: DataFrame
    staged: DataFrame
    fact: DataFrame
    dimension: DataFrame
    monthly: DataFrame

    @classmethod
    def build(cls, raw: DataFrame, meta: DataFrame) -> "Relations":
        staged = staging.staged_rates(raw)
        fact = series.to_fact(staging.current_versions(staged).select(*staging.STAGED_COLUMNS))
        dimension = marts.currency_dimension(marts.currency_codes(staged), meta)
        return cls(raw, staged, fact, dimension, marts.monthly_summary(fact))

    def get(self, name: str) -> DataFrame:
        return {RAW: self.raw, STAGED: self.staged, FACT: self.fact,
                DIMENSION: self.dimension, MONTHLY: self.monthly}[name]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(rel: Relations) -> DataFrame:
    """NULL count of each checked column, one row per column, passing ones included."""
    frames = []
    for relation in dict.fromkeys(r for r, _ in NOT_NULL):
        cols = [c for r, c in NOT_NULL if r == relation]
        counts = rel.get(relation).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(relation).alias("relation"), F.lit(c).alias("column_name"),
                     F.col(c).cast("long").alias("failures"))
            for c in cols
        ])).alias("r")).select("r.*"))
    return _union(frames)


def _repeats(df: DataFrame, relation: str, column: str) -> DataFrame:
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(relation).alias("relation"), F.lit(column).alias("column_name"), "value", "occurrences")
    )


def check_unique(rel: Relations) -> DataFrame:
    """Each non-NULL value repeated in a checked column, with its count."""
    return _union([_repeats(rel.get(r), r, c) for r, c in UNIQUE])


def _outside(df: DataFrame, relation: str, column: str, accepted: tuple[str, ...]) -> DataFrame:
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(relation).alias("relation"), F.lit(column).alias("column_name"), "value", "occurrences")
    )


def check_accepted_values(rel: Relations) -> DataFrame:
    """Each distinct value outside its accepted list (case-sensitive), with its count."""
    return _union([_outside(rel.get(r), r, c, values) for r, c, values in ACCEPTED])


def check_rate_positive(fact: DataFrame) -> DataFrame:
    """Fact rows whose rate is zero or negative."""
    return fact.where(F.col("exchange_rate") <= 0).select("rate_key", "rate_date", "currency_pair", "exchange_rate")


def check_mean_within_max(fact: DataFrame) -> DataFrame:
    """Fact rows whose 30-row mean exceeds the 30-row maximum at four decimals."""
    avg, mx = F.col("rolling_30d_avg"), F.col("rolling_30d_max")
    return fact.where(
        avg.isNotNull() & mx.isNotNull() & (round_half_away(avg, 4) > round_half_away(mx, 4))
    ).select("rate_key", "currency_pair", "rolling_30d_avg", "rolling_30d_max")


def _relation_counts(rel: Relations, relation: str) -> DataFrame:
    """All non-uniqueness checks of one relation in one aggregate pass, as report rows.

    Accepted-value failures are the size of the set of bad values: each task
    combines its own small set, so no distinct-aggregate expansion is needed.
    """
    df = rel.get(relation)
    counts = []
    for r, c in NOT_NULL:
        if r == relation:
            counts.append((f"not_null:{r}.{c}", F.count_if(F.col(c).isNull())))
    for r, c, values in ACCEPTED:
        if r == relation:
            bad = F.when(~F.col(c).isin(*values), F.col(c))
            counts.append((f"accepted_values:{r}.{c}", F.size(F.collect_set(bad))))
    if relation == FACT:
        avg, mx = F.col("rolling_30d_avg"), F.col("rolling_30d_max")
        counts.append(("rate_positive:rate_fact", F.count_if(F.col("exchange_rate") <= 0)))
        counts.append(("mean_within_max:rate_fact", F.count_if(
            avg.isNotNull() & mx.isNotNull() & (round_half_away(avg, 4) > round_half_away(mx, 4)))))
    aggregated = df.agg(*[expr.cast("long").alias(f"c{i}") for i, (_, expr) in enumerate(counts)])
    return aggregated.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.lit(relation).alias("relation"),
                 F.col(f"c{i}").alias("failures"))
        for i, (name, _) in enumerate(counts)
    ])).alias("r")).select("r.*")


def quality_report(rel: Relations) -> DataFrame:
    """One row per check (22): name, relation, failure count and pass flag.

    Each relation is read once for all of its counting checks and once more
    for each uniqueness check; every part is a global aggregate, which always
    yields its rows, so passing checks are reported with zero failures.
    """
    parts = [_relation_counts(rel, r) for r in (RAW, STAGED, FACT, DIMENSION, MONTHLY)]
    parts += [
        _repeats(rel.get(r), r, c).agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
            F.lit(f"unique:{r}.{c}").alias("check_name"), F.lit(r).alias("relation"), "failures")
        for r, c in UNIQUE
    ]
    return _union(parts).withColumn("passed", F.col("failures") == 0)


def failing_checks(report: DataFrame) -> DataFrame:
    """The report rows of checks with at least one failure."""
    return report.where(F.col("failures") > 0).select("check_name", "relation", "failures")


class QualityGateError(RuntimeError):
    """Raised when any data check reports failures; ``report`` holds all checks."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def enforce(report: DataFrame) -> None:
    """Raise :class:`QualityGateError` when any check failed.

    Only the failing rows, at most one per check, reach the Spark driver.
    """
    failed = failing_checks(report).collect()
    if failed:
        summary = ", ".join(f"{r.check_name}={r.failures}" for r in failed)
        raise QualityGateError(f"{len(failed)} data checks failed: {summary}", report)


# Oracle SQL over the stored tables, used by the tests.
_ALL_CTE = marts.MONTHLY_CTE + "," + marts.DIMENSION_CTE.replace(staging.STAGED_CTE + ",", "")
_SQL_NAMES = {RAW: "fx_rates", STAGED: "staged", FACT: "fact", DIMENSION: "dimension", MONTHLY: "monthly"}

CHECK_NOT_NULL_SQL = "WITH" + _ALL_CTE + """
SELECT 'fx_rates' AS relation, 'rate_date' AS column_name, count(*) FILTER (WHERE rate_date IS NULL) AS failures FROM fx_rates
UNION ALL SELECT 'fx_rates', 'base_currency', count(*) FILTER (WHERE base_currency IS NULL) FROM fx_rates
UNION ALL SELECT 'fx_rates', 'target_currency', count(*) FILTER (WHERE target_currency IS NULL) FROM fx_rates
UNION ALL SELECT 'fx_rates', 'exchange_rate', count(*) FILTER (WHERE exchange_rate IS NULL) FROM fx_rates
UNION ALL SELECT 'staged_rates', 'rate_key', count(*) FILTER (WHERE rate_key IS NULL) FROM staged
UNION ALL SELECT 'staged_rates', 'rate_date', count(*) FILTER (WHERE rate_date IS NULL) FROM staged
UNION ALL SELECT 'staged_rates', 'base_currency', count(*) FILTER (WHERE base_currency IS NULL) FROM staged
UNION ALL SELECT 'rate_fact', 'rate_key', count(*) FILTER (WHERE rate_key IS NULL) FROM fact
UNION ALL SELECT 'rate_fact', 'exchange_rate', count(*) FILTER (WHERE exchange_rate IS NULL) FROM fact
UNION ALL SELECT 'rate_fact', 'base_currency', count(*) FILTER (WHERE base_currency IS NULL) FROM fact
UNION ALL SELECT 'currency_dimension', 'currency_code', count(*) FILTER (WHERE currency_code IS NULL) FROM dimension
UNION ALL SELECT 'monthly_summary', 'avg_rate', count(*) FILTER (WHERE avg_rate IS NULL) FROM monthly
"""

CHECK_UNIQUE_SQL = "WITH" + marts.FACT_CTE + "," + marts.DIMENSION_CTE.replace(staging.STAGED_CTE + ",", "") + """
SELECT 'staged_rates' AS relation, 'rate_key' AS column_name, rate_key AS value, count(*) AS occurrences
FROM staged WHERE rate_key IS NOT NULL GROUP BY rate_key HAVING count(*) > 1
UNION ALL
SELECT 'rate_fact', 'rate_key', rate_key, count(*) FROM fact WHERE rate_key IS NOT NULL
GROUP BY rate_key HAVING count(*) > 1
UNION ALL
SELECT 'currency_dimension', 'currency_code', currency_code, count(*) FROM dimension
WHERE currency_code IS NOT NULL GROUP BY currency_code HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = "WITH" + marts.FACT_CTE + """
SELECT 'fx_rates' AS relation, 'base_currency' AS column_name, base_currency AS value, count(*) AS occurrences
FROM fx_rates WHERE base_currency NOT IN ('EUR', 'USD', 'INR') GROUP BY base_currency
UNION ALL
SELECT 'staged_rates', 'base_currency', base_currency, count(*) FROM staged
WHERE base_currency NOT IN ('EUR', 'USD', 'INR') GROUP BY base_currency
UNION ALL
SELECT 'rate_fact', 'base_currency', base_currency, count(*) FROM fact
WHERE base_currency NOT IN ('EUR', 'USD', 'INR') GROUP BY base_currency
UNION ALL
SELECT 'rate_fact', 'daily_trend', daily_trend, count(*) FROM fact
WHERE daily_trend NOT IN ('strengthening', 'weakening', 'unchanged', 'no_data') GROUP BY daily_trend
UNION ALL
SELECT 'rate_fact', 'vs_30d_avg_label', vs_30d_avg_label, count(*) FROM fact
WHERE vs_30d_avg_label NOT IN ('above_average', 'below_average', 'at_average') GROUP BY vs_30d_avg_label
"""

CHECK_RATE_POSITIVE_SQL = "WITH" + marts.FACT_CTE + """
SELECT rate_key, rate_date, currency_pair, exchange_rate FROM fact WHERE exchange_rate <= 0
"""

CHECK_MEAN_WITHIN_MAX_SQL = "WITH" + marts.FACT_CTE + f"""
SELECT rate_key, currency_pair, rolling_30d_avg, rolling_30d_max FROM fact
WHERE rolling_30d_avg IS NOT NULL AND rolling_30d_max IS NOT NULL
  AND {sql_round('rolling_30d_avg', 4)} > {sql_round('rolling_30d_max', 4)}
"""


def _report_sql() -> str:
    parts = []
    for r, c in NOT_NULL:
        parts.append(f"SELECT 'not_null:{r}.{c}' AS check_name, '{r}' AS relation, "
                     f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {_SQL_NAMES[r]}")
    for r, c in UNIQUE:
        parts.append(f"SELECT 'unique:{r}.{c}', '{r}', count(*) FROM (SELECT {c} FROM {_SQL_NAMES[r]} "
                     f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)")
    for r, c, values in ACCEPTED:
        listed = ", ".join(f"'{v}'" for v in values)
        parts.append(f"SELECT 'accepted_values:{r}.{c}', '{r}', count(DISTINCT {c}) FROM {_SQL_NAMES[r]} "
                     f"WHERE {c} NOT IN ({listed})")
    parts.append("SELECT 'rate_positive:rate_fact', 'rate_fact', count(*) FROM fact WHERE exchange_rate <= 0")
    parts.append("SELECT 'mean_within_max:rate_fact', 'rate_fact', count(*) FROM fact "
                 "WHERE rolling_30d_avg IS NOT NULL AND rolling_30d_max IS NOT NULL "
                 f"AND {sql_round('rolling_30d_avg', 4)} > {sql_round('rolling_30d_max', 4)}")
    body = "\nUNION ALL ".join(parts)
    return "WITH" + _ALL_CTE + f"""
SELECT check_name, relation, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM ({body})"""


QUALITY_REPORT_SQL = _report_sql()

QUALITY_GATE_SQL = "WITH report AS (" + QUALITY_REPORT_SQL + """)
SELECT check_name, relation, failures FROM report WHERE failures > 0"""
