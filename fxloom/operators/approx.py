"""Approximate aggregates for monitoring at scale.

HyperLogLog++, the Greenwald-Khanna quantile summary and KLL sketches are all mergeable,
so Spark combines them map-side and every group costs a fixed-size buffer
however many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-pair estimate.
PAIR_COUNT_RSD = 0.01
# Quantile summary accuracy: rank error at most N / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Sketches of this size miss a rank by less than 0.5 % of the rows.
REGION_SKETCH_SIZE = 800


def approx_active_pairs(staged: DataFrame) -> DataFrame:
    """Exact staged row count and estimated distinct pairs per date."""
    pair = F.xxhash64("base_currency", "target_currency")
    return staged.groupBy("rate_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(pair, PAIR_COUNT_RSD).alias("approx_pairs"),
    )


def rate_quantiles_by_region(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of rates per base and target region.

    Every pair is summed up by one quantile sketch, in the partitioning that the fact's windows left.  Only these
    sketches, not the fact, meet the regions and are merged.  The sketches choose what they keep at random,
    so reruns may differ within the error bound.
    """
    pairs = fact.groupBy("base_currency", "target_currency").agg(
        F.count("exchange_rate").alias("n"), F.kll_sketch_agg_double("exchange_rate", REGION_SKETCH_SIZE).alias("sketch"))
    regions = dimension.select(F.col("currency_code").alias("target_currency"), "region")
    merged = pairs.join(regions, "target_currency").groupBy("base_currency", "region").agg(
        F.sum("n").alias("observations"), F.kll_merge_agg_double("sketch", REGION_SKETCH_SIZE).alias("sketch"))
    return merged.select(
        "base_currency", "region", "observations",
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for q, name in ((0.5, "p50"), (0.9, "p90"))])


def move_quantiles_by_base(fact: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of absolute daily moves per month and base."""
    q = F.percentile_approx(F.abs("daily_change_pct"), [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        fact.where(F.col("daily_change_pct").isNotNull())
        .groupBy("rate_month", "base_currency")
        .agg(F.count(F.lit(1)).alias("moves"), q.alias("_q"))
        .select("rate_month", "base_currency", "moves",
                F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )
