"""Removal of boilerplate lines that spread over many sites.

A line's spread is the number of distinct sites that carry it.  HyperLogLog sketches per
line digest estimate it in one aggregation that combines before the shuffle.  Lines
whose estimate lies near the threshold are counted exactly.  A line that reaches the threshold
is removed everywhere but in its first document, so no text disappears from the corpus.

Only digests and places of lines are shuffled; texts move once, for the join with
the places to remove.  Everything is DataFrame operations.

Lines are compared without surrounding blanks; blank lines never count.  Null texts stay
null.  A null site counts as one site.  Rows with equal id and text are one document here and
are treated alike.  "First" means the smallest id (null first), then the smallest text digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Low enough for passages whose copies stand mostly on one large site.
MIN_SITES = 5
#: Standard error of a sketch with 2^SKETCH_BITS slots is about 1.04 / 2^(SKETCH_BITS / 2), here 6.5 %.
SKETCH_BITS = 8
#: Estimates within this share of the threshold, over four standard errors, are recounted.
NEAR = 0.3


def _document() -> list[Column]:
    return [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"), F.unhex(F.md5("text")).alias("_text")]


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Digests of lines found on at least ``min_sites`` sites, with their first place.

    ``lines`` has the columns ``line`` (digest), ``site`` and ``place`` (orderable).
    """
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"), F.min("place").alias("first")
    ).where(F.col("sites") >= min_sites * (1 - NEAR)).checkpoint()
    near = spread.where(F.col("sites") <= min_sites * (1 + NEAR))
    exact = (
        lines.join(near.select("line"), "line", "left_semi").select("line", "site").distinct()
        .groupBy("line").agg(F.count("site").alias("exact"))
    )
    return (
        spread.join(exact, "line", "left").where(F.coalesce("exact", "sites") >= min_sites).select("line", "first")
    )


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Documents without widespread lines, all columns kept, plus ``n_lines`` and ``n_removed``."""
    site = F.coalesce(F.col("source").cast("string"), F.lit(""))
    split = docs.where(F.col("text").isNotNull()).select(
        *_document(), F.col("doc_id").cast("long").alias("_order"), site.alias("site"), F.posexplode(F.split("text", "\n")))
    lines = split.where(F.trim("col") != "").select(
        "_id", "_text", "pos", "site", F.unhex(F.md5(F.trim("col"))).alias("line"),
        F.struct("_order", "_id", "_text").alias("place"))
    spread = boilerplate_lines(lines, min_sites)
    removed = (
        lines.join(spread, "line").where(F.col("place") != F.col("first"))
        .groupBy("_id", "_text").agg(F.collect_set("pos").alias("_removed"))
    )
    names = docs.columns
    keyed = docs.select(F.struct(*[docs[c] for c in names]).alias("_row"), *_document())
    rows = keyed.join(removed, ["_id", "_text"], "left")
    parts, gone = F.split("_row.text", "\n"), F.col("_removed")
    kept = F.array_join(F.filter(parts, lambda line, at: ~F.array_contains(gone, at)), "\n")
    return rows.select(
        *[F.when(gone.isNull(), F.col("_row.text")).otherwise(kept).alias(c) if c == "text" else F.col(f"_row.`{c}`")
          for c in names],
        F.coalesce(F.size(parts), F.lit(0)).alias("n_lines"),
        F.when(gone.isNull(), 0).otherwise(F.size(gone)).alias("n_removed"),
    )


def site_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return remove_boilerplate(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "source", "n_lines", "n_removed", "text")
