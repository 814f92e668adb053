"""Incremental refresh of the stored fact and monthly summary after raw changes.

A raw change on date d reaches a series from d onward: the previous rate of
the next observation and the 30-observation frames of the next 29.  The
refresh therefore

1. finds the pairs with a row on a changed date, before or after the change;
2. recomputes those pairs from the earliest changed date, reading back only
   the 29 stored observations before it that the frames need (recent month
   partitions first, full history only for sparse pairs), and reading the
   raw table only from the earliest date those observations reach;
3. compares the result with the stored rows and rewrites only the months that
   hold a difference, keeping every other pair's rows of those months;
4. recomputes the summary of those months from the rewritten fact.

Everything it writes is first fixed in the run folder, so the stored tables
are replaced from stable inputs and a rerun converges to the same state.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxloom.operators import marts, series, staging
from fxloom.plans import publish, raw_table
from fxloom.sources.tables import new_run_folder

PAIR = ["base_currency", "target_currency"]
# Observations before a change that the 30-row frames need.
SEED_ROWS = 29
# How far back the first look for those observations reaches.
LOOKBACK_DAYS = 120


def _seeds(before: DataFrame) -> DataFrame:
    """Per pair, the date of the SEED_ROWS-th observation back and how many were seen."""
    w = Window.partitionBy(*PAIR).orderBy(F.col("rate_date").desc())
    return (
        before.select(*PAIR, "rate_date", F.row_number().over(w).alias("_n"))
        .where(F.col("_n") <= SEED_ROWS)
        .groupBy(*PAIR).agg(F.min("rate_date").alias("_from"), F.count(F.lit(1)).alias("_seen"))
    )


def _same(a: str, b: str, columns: list[str]):
    return reduce(lambda acc, c: acc & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")),
                  columns, F.lit(True))


def refresh_fact(spark: SparkSession, raw_path: str, marts_root: str, changed_dates: DataFrame) -> DataFrame:
    """Bring the stored fact and summary in line with the raw table; report changed rows per pair."""
    run = new_run_folder(spark, "refresh")
    first = changed_dates.agg(F.min("rate_date").alias("d")).first()["d"]
    empty = spark.createDataFrame([], "base_currency string, target_currency string, changed_rows bigint")
    if first is None:
        return empty

    marts_root = publish.current_version(spark, marts_root)
    stored = publish.read_mart(spark, marts_root, publish.FACT)
    changed_raw = raw_table.read_raw(spark, raw_path).join(changed_dates, "rate_date", "left_semi")
    affected = raw_table.stage(
        staging.deduplicated_rates(changed_raw).select(*PAIR)
        .unionByName(stored.join(changed_dates, "rate_date", "left_semi").select(*PAIR))
        .distinct(), run, "pairs")

    # The 29 stored observations before the first change seed the frames.  Look
    # in the recent months first (partition pruning on rate_month); only pairs
    # too sparse to have 29 observations there are looked up in full history.
    recent_from = dt.date(first.year, first.month, 1) - dt.timedelta(days=LOOKBACK_DAYS)
    before = stored.where(F.col("rate_date") < F.lit(first)).join(affected, PAIR, "left_semi")
    recent = _seeds(before.where(F.col("rate_month") >= F.lit(recent_from)))
    dense = recent.where(F.col("_seen") >= SEED_ROWS)
    sparse = affected.join(dense, PAIR, "left_anti")
    since = raw_table.stage(
        dense.unionByName(_seeds(before.join(sparse, PAIR, "left_semi"))).select(*PAIR, "_from"),
        run, "seeds")
    lower = since.agg(F.min("_from").alias("d")).first()["d"] or first
    lower = min(lower, first)

    # Rows of one key depend only on rows of the same date and pair, so the raw table is read from ``lower`` on
    # (pruned by date partition) and cut to the affected series before its rows are shuffled.
    series_start = affected.join(since, PAIR, "left").select(*PAIR, F.coalesce("_from", F.lit(first)).alias("_from"))
    needed = (
        staging.staged_rates(raw_table.read_raw(spark, raw_path).where(F.col("rate_date") >= F.lit(lower)))
        .join(series_start, PAIR).where(F.col("rate_date") >= F.col("_from"))
    )
    seeded = staging.current_versions(needed).select(*staging.STAGED_COLUMNS)
    recomputed = raw_table.stage(
        series.to_fact(seeded).where(F.col("rate_date") >= F.lit(first)), run, "recomputed")
    old = stored.join(affected, PAIR, "left_semi").where(F.col("rate_date") >= F.lit(first))

    diff = raw_table.stage(
        recomputed.alias("n").join(old.alias("o"), F.col("n.rate_key") == F.col("o.rate_key"), "full_outer")
        .where(~_same("n", "o", series.FACT_COLUMNS))
        .select(F.coalesce("n.base_currency", "o.base_currency").alias("base_currency"),
                F.coalesce("n.target_currency", "o.target_currency").alias("target_currency"),
                F.coalesce("n.rate_month", "o.rate_month").alias("rate_month")),
        run, "diff")
    months = diff.select("rate_month").distinct()

    in_reach = F.col("rate_date") >= F.lit(first)
    kept = stored.join(months, "rate_month", "left_semi").join(
        affected.withColumn("_affected", F.lit(True)), PAIR, "left"
    ).where(~(F.coalesce(F.col("_affected"), F.lit(False)) & in_reach)).select(*series.FACT_COLUMNS)
    fresh = recomputed.join(months, "rate_month", "left_semi").select(*series.FACT_COLUMNS)
    new_months = raw_table.stage(kept.unionByName(fresh), run, "fact_months")
    emptied = [r.rate_month for r in months.join(new_months.select("rate_month").distinct(), "rate_month",
                                                  "left_anti").collect()]

    fact_path = publish.mart_path(marts_root, publish.FACT)
    if new_months.limit(1).count():
        (new_months.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("rate_month").parquet(fact_path))
    raw_table.drop_partitions(spark, fact_path, _partition_last(new_months.schema, "rate_month"),
                              "rate_month", emptied)

    monthly_path = publish.mart_path(marts_root, publish.MONTHLY)
    summary = raw_table.stage(
        marts.monthly_summary(publish.read_mart(spark, marts_root, publish.FACT).join(months, "rate_month",
                                                                                      "left_semi")),
        run, "monthly_months")
    if summary.limit(1).count():
        (summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("rate_month").parquet(monthly_path))
    raw_table.drop_partitions(spark, monthly_path, _partition_last(summary.schema, "rate_month"),
                              "rate_month", emptied)

    return diff.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("changed_rows"))


def _partition_last(schema: T.StructType, column: str) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != column] +
                        [f for f in schema.fields if f.name == column])
