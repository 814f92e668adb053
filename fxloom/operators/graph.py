"""Currency graphs: connected components and fewest-hop conversion paths.

Codes are nodes and quoted pairs are edges.  The edge list is the distinct
pairs (a few per code), so after one aggregation of the rates the iterations
run over a small relation.  Each iteration is one join and one aggregation;
lineage is cut with ``checkpoint()`` into the session's shared checkpoint
folder so a lost executor never replays earlier rounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.functions.components import connected_components


def currency_components(current: DataFrame) -> DataFrame:
    """Each code with the smallest code of its connected component and the component size."""
    pairs = current.select(F.col("base_currency").alias("a"), F.col("target_currency").alias("b")).distinct().checkpoint()
    codes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    labels = codes.join(connected_components(pairs), "node", "left").select(
        F.col("node").alias("code"), F.coalesce("component", "node").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("code").alias("currency_code"), F.col("label").alias("component"), "component_size"
    )


def multi_hop_rates(current: DataFrame, on: dt.date, source: str = "EUR", max_hops: int = 6) -> DataFrame:
    """Fewest-hop conversion from ``source`` to every reachable code on one date.

    Steps follow quotes (factor q) and reverse quotes (factor 1/q) unless the
    reverse pair is quoted itself.  Breadth-first rounds keep, per newly
    reached code, the smallest code sequence; since all paths of a round have
    the same length, Spark's element-wise array order is the code-by-code
    order, and the smallest path to a node extends the smallest path to some
    predecessor.
    """
    day = current.where(F.col("rate_date") == F.lit(on)).select(
        F.col("base_currency").alias("x"), F.col("target_currency").alias("y"), F.col("exchange_rate").alias("q")
    )
    forward = day.select(F.col("x").alias("src"), F.col("y").alias("dst"), F.col("q").alias("factor"))
    reverse = (
        day.alias("d")
        .join(day.select(F.col("x").alias("rx"), F.col("y").alias("ry")),
              (F.col("d.y") == F.col("rx")) & (F.col("d.x") == F.col("ry")), "left_anti")
        .select(F.col("y").alias("src"), F.col("x").alias("dst"),
                F.try_divide(F.lit(1.0), F.col("q")).alias("factor"))
    )
    steps = forward.unionByName(reverse).where(F.col("src") != F.col("dst")).checkpoint()

    visited = steps.sparkSession.range(1).select(
        F.lit(source).alias("node"), F.lit(0).alias("hops"),
        F.array(F.lit(source)).alias("path"), F.lit(1.0).alias("rate"),
    )
    frontier = visited
    for hop in range(1, max_hops + 1):
        reached = (
            frontier.join(steps, frontier["node"] == steps["src"])
            .select(F.col("dst").alias("node"),
                    F.concat(F.col("path"), F.array(F.col("dst"))).alias("path"),
                    (F.col("rate") * F.col("factor")).alias("rate"))
            .join(visited.select("node"), "node", "left_anti")
            .groupBy("node")
            .agg(F.min_by(F.struct("path", "rate"), "path").alias("_best"))
            .select("node", F.lit(hop).alias("hops"), F.col("_best.path").alias("path"),
                    F.col("_best.rate").alias("rate"))
            .checkpoint()
        )
        if reached.limit(1).count() == 0:
            break
        visited = visited.unionByName(reached)
        frontier = reached
    return visited.where(F.col("hops") > 0).select(
        F.col("node").alias("target_currency"), F.col("hops").cast("int").alias("hops"),
        F.array_join("path", ">").alias("path"), "rate",
    )


# Oracle SQL over the stored tables, used by the tests.
CURRENCY_COMPONENTS_SQL = """
WITH RECURSIVE staged AS (
    SELECT DISTINCT upper(trim(base_currency, ' ')) AS b, upper(trim(target_currency, ' ')) AS t
    FROM fx_rates
    WHERE rate_date IS NOT NULL AND exchange_rate > 0 AND isfinite(exchange_rate)
),
edges AS (SELECT b AS s, t AS d FROM staged UNION SELECT t, b FROM staged),
nodes AS (SELECT s AS code FROM edges UNION SELECT b FROM staged),
reach(code, other) AS (
    SELECT code, code FROM nodes
    UNION
    SELECT r.code, e.d FROM reach r JOIN edges e ON e.s = r.other
),
labels AS (SELECT code, min(other) AS component FROM reach GROUP BY code)
SELECT code AS currency_code, component, count(*) OVER (PARTITION BY component) AS component_size
FROM labels
"""
