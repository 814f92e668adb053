"""Mixing sources to target weights by hash thresholds.

Every document has a fixed hash.  A source that is to give a part of its words gives the documents whose
hash lies below a threshold, so mixes of growing budgets nest and reruns agree.  The threshold is found
without sorting: sizes are summed by source and leading hash bits, the bucket in which the running
sum passes the budget is refined by further bits, and so on; only that bucket's documents are read into
the next sum.  A source whose target exceeds its size gives every document once or more
and repeats those below the threshold.

Documents are taken whole, so a source misses its target by at most half the size of the document at the
threshold.  Rows with equal id and size are taken alike.  A null source is a source of its own, a null text has
size 0.  An empty table gives no rows.  Everything is DataFrame operations, and every join and sum on
documents is keyed by source and hash bits, so that a large source spreads over all tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxloom.sources.tables import new_run_folder

#: Three sums of 12 bits part a source into up to 2^36 buckets.
LEVEL_BITS = 12
LEVELS = 3
HASH_BITS = LEVEL_BITS * LEVELS


def count_words(name: str) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(name), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _stored(frame: DataFrame, name: str) -> DataFrame:
    folder = f"{new_run_folder(frame.sparkSession, name)}/{name}"
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def _hash(levels: int) -> Column:
    """The leading bits of a document's hash, as many as ``levels`` sums use."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "size"), 64 - LEVEL_BITS * levels)


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Distinct ``source`` values, ordered by code point with null last, that get ``weights`` in turn."""
    # Sorted ranges number their rows by themselves; only the counts per range are summed in one place.
    ranged = _stored(
        sources.select("source").distinct().repartitionByRange(F.col("source").isNull(), F.col("source"))
        .sortWithinPartitions(F.col("source").asc_nulls_last())
        .select("source", F.monotonically_increasing_id().alias("id")), "ranges")
    part = F.shiftright("id", 33)
    before = ranged.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    place = F.col("before") + F.col("id") - F.shiftleft("part", 33)
    return ranged.withColumn("part", part).join(before, "part").select(
        "source", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).alias("weight"))


def share_budget(sources: DataFrame, budget: float, most: int) -> DataFrame:
    """Adds ``target``: the budget shared by ``weight``, but at most ``most`` times a source's ``source_size``.

    What such sources can't take is shared among the others, again by weight, until none is above its limit.
    """
    limit = F.col("source_size") * most
    level, full = 0.0, -1
    while True:
        over = limit <= F.col("weight") * level
        now = sources.agg(
            F.count_if(over).alias("full"), F.coalesce(F.sum(F.when(over, limit)), F.lit(0)).alias("given"),
            F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0)).alias("weights")).first()
        if now["full"] == full or not now["weights"]:
            break
        full, level = now["full"], (budget - now["given"]) / now["weights"]
    level = level if now["weights"] else math.inf
    return sources.withColumn("target", F.when(F.col("weight") > 0, F.least(limit.cast("double"), F.col("weight") * level)).otherwise(0.0))


def _same_source(a: str, b: str) -> Column:
    return F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))


def thresholds(docs: DataFrame, sums: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the hash below which documents have about ``rest`` words together.

    ``docs`` has ``source``, ``doc_id`` and ``size``; ``sums`` holds their sizes by source and the first level's
    hash; ``budgets`` has ``source`` and ``rest``, which is less than the source's size.
    """
    goals = budgets.select("source", F.lit(0).cast("long").alias("hash"), "rest")
    for level in range(1, LEVELS + 1):
        if level > 1:
            d, g = docs.select("source", "size", _hash(level - 1).alias("hash"), _hash(level).alias("finer")).alias("d"), goals.alias("g")
            sums = d.join(g, _same_source("d", "g") & (F.col("d.hash") == F.col("g.hash"))).groupBy(
                "d.source", F.col("finer").alias("hash")).agg(F.sum("size").alias("size"))
        s, g = sums.alias("s"), goals.alias("g")
        running = F.sum("s.size").over(Window.partitionBy("s.source").orderBy("s.hash"))
        goals = s.join(g, _same_source("s", "g")).select(
            "s.source", "s.hash", F.col("s.size").alias("held"), (F.col("rest") - running + F.col("s.size")).alias("rest")
        ).where((F.col("rest") > 0) & (F.col("rest") <= F.col("held")))
    closer = F.when(F.col("rest") * 2 >= F.col("held"), 1).otherwise(0)
    return goals.select("source", (F.col("hash") + closer).alias("threshold"))


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: int = 2) -> DataFrame:
    """Documents with ``source_size``, ``target`` and ``copies``, how often the mix takes them (0 to ``most``).

    ``docs`` has ``doc_id``, ``source``, ``size`` and any further columns but those three; ``weights`` has one row per ``source`` with its
    ``weight``.  The mix holds ``share`` times the words of the corpus, as far as ``most`` allows.
    """
    sums = _stored(docs.groupBy("source", _hash(1).alias("hash")).agg(F.sum("size").alias("size")), "sums")
    sizes, w = sums.groupBy("source").agg(F.sum("size").alias("source_size")).alias("s"), weights.alias("w")
    sources = _stored(sizes.join(w, _same_source("s", "w"), "left").select(
        "s.source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight")), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    goals = share_budget(sources, total * share, most).withColumn("times", times).withColumn(
        "rest", F.col("target") - F.col("times") * F.col("source_size"))
    g, t = goals.alias("g"), thresholds(docs, sums, goals).alias("t")
    plan = g.join(t, _same_source("g", "t"), "left").select("g.*", F.coalesce("threshold", F.lit(0)).alias("threshold"))
    # One row per source and first bits, so that documents of a large source meet their threshold in many tasks.
    s, p = sums.select("source", "hash").alias("s"), plan.alias("p")
    decided = s.join(p, _same_source("s", "p")).select("p.*", "s.hash").alias("p")
    d = docs.withColumn("_hash", _hash(1)).alias("d")
    return d.join(decided, _same_source("d", "p") & (F.col("d._hash") == F.col("p.hash"))).select(
        *[F.col(f"d.`{c}`") for c in docs.columns], "source_size", "target",
        (F.col("times") + F.when(_hash_of("d") < F.col("threshold"), 1).otherwise(0)).alias("copies"))


def _hash_of(side: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(f"{side}.doc_id", f"{side}.size"), 64 - HASH_BITS)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document go into a mix of half as many words again, with sources weighing 3, 1 and 2 in turn."""
    docs = _stored(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", count_words("text").alias("size")), "sizes")
    return mix(docs, cyclic_weights(docs, (3, 1, 2))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))
