"""Exact Jaccard links between documents over five-word shingles.

1. Documents with equal shingle sets are merged.
2. Min-hash keys bring similar sets together.  A key joins two min-hashes, and there are
   ``KEYS`` keys, so two sets with a similarity of 0.8 share none with probability 1e-9.
   Sets that share a key and whose sketches agree form families, which hold every
   possible link.
3. Each family is searched exactly with a token-group matrix: its sets are partitioned into
   groups of similar sets, each group stores the union of its shingles, and the overlap of
   a query set with that union bounds its overlap with every member.  Only groups that
   reach the bound are opened.  A search visits no document twice, so a family of
   copies is never expanded into pairs.  Large families are cut into blocks.
4. Connected components over the links found give the classes.

Null texts, texts without words and rows without an id link with nothing.  Texts of fewer than
five words have one shingle, the whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.functions.components import connected_components
from fxloom.llm.text import tokens, utf8
from fxloom.sources.tables import new_run_folder

WORDS = 5
SIMILARITY_PCT = 80
KEYS = 20
LANES = 64
#: Of 64 sketch lanes: agreement from which two sets may belong to one family, and from
#: which one set stands for the other when later sets are compared.
FAMILY_LANES = 16
LEADER_LANES = 54
BLOCK = 1_000
GROUP = 32
MATRIX_CELLS = 1 << 27

_RANDOM = np.random.default_rng(20_240_501)
_BYTE_CODES = _RANDOM.integers(0, 1 << 64, 256, np.uint64)
_LANE_FACTORS = _RANDOM.integers(0, 1 << 63, LANES, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5


class ShingleHasher:
    """64-bit hashes of all shingles of a text from running sums over its bytes."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        factors = np.full(size + size // 2, _BASE, np.uint64)
        factors[0] = 1
        self.powers = np.multiply.accumulate(factors)
        factors[1:] = pow(_BASE, -1, 1 << 64)
        self.inverses = np.multiply.accumulate(factors)

    def distinct(self, text: bytes) -> np.ndarray:
        """Sorted hashes of the text's distinct shingles."""
        found = tokens(text)
        if not found:
            return np.empty(0, np.uint64)
        line = np.frombuffer(b" ".join(found) + b" ", np.uint8)
        if len(line) >= len(self.powers):
            self._grow(len(line) + 1)
        sums = np.zeros(len(line) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[line] * self.powers[:len(line)], out=sums[1:])
        ends = np.flatnonzero(line == 32) + 1
        starts = np.concatenate([[0], ends[:-1]])
        width = min(WORDS, len(ends))
        starts, ends = starts[:len(ends) - width + 1], ends[width - 1:]
        hashes = (sums[ends] - sums[starts]) * self.inverses[starts]
        hashes ^= hashes >> np.uint64(31)
        return np.unique(hashes * np.uint64(0xD6E8FEB86659FD93))


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of a set in each lane."""
    lowest = np.full(LANES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(lowest, (shingles[at:at + 4096, None] * _LANE_FACTORS).min(0), out=lowest)
    return lowest


def _sketch(batches):
    hasher = ShingleHasher()
    pair = np.arange(KEYS, dtype=np.uint64)
    for batch in batches:
        sizes, digests, keys, sketches = [], [], [], []
        for text in batch["text"].to_pylist():
            shingles = hasher.distinct(text)
            sizes.append(len(shingles))
            if not len(shingles):
                digests.append(None)
                keys.append(None)
                sketches.append(None)
                continue
            lowest = min_hashes(shingles)
            mixed = shingles * np.uint64(_BASE)
            digests.append(b"".join(int(x).to_bytes(8, "little") for x in (
                shingles.sum(), (mixed ^ (mixed >> np.uint64(29))).sum())))
            keys.append(((lowest[:KEYS] * np.uint64(31) ^ lowest[KEYS:2 * KEYS]) * np.uint64(_BASE) + pair).view(np.int64))
            sketches.append((lowest & np.uint64(255)).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
            pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary()),
        ], ["doc_id", "text_key", "n_shingles", "digest", "keys", "sketch"])


def _families(batches):
    """Links that join sets into families; rows arrive sorted by key.

    Within a key every set joins the leaders it resembles.  It becomes a leader itself
    unless one stands for it.  Only links that connect something new are returned, fewer
    than there are rows.
    """
    key, ids, sketches, joined = None, [], np.empty((0, LANES), np.uint8), np.empty(0, int)
    sent: set[tuple[int, int]] = set()
    for batch in batches:
        keys, nodes = batch["key"].to_numpy(), batch["node"].to_numpy()
        lanes = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8).reshape(-1, LANES)
        edges = []
        cuts = np.flatnonzero(np.diff(keys)) + 1
        firsts, lasts = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(keys)]])
        for first, last in zip(firsts.tolist(), lasts.tolist(), strict=True):
            if keys[first] != key:
                if last - first == 1 and last < len(keys):
                    continue
                key, ids, sketches, joined = keys[first], [], np.empty((8, LANES), np.uint8), np.empty(8, int)
            for row in range(first, last):
                agree = (sketches[:len(ids)] == lanes[row]).sum(1) if ids else np.empty(0, int)
                node = int(nodes[row])
                # Leaders already connected carry the same number in ``joined``.
                parts, at = np.unique(joined[:len(ids)][agree >= FAMILY_LANES], return_index=True)
                near = np.flatnonzero(agree >= FAMILY_LANES)[at]
                edges += [(node, ids[i]) for i in near]
                if len(parts) > 1:
                    joined[:len(ids)][np.isin(joined[:len(ids)], parts)] = parts[0]
                if not ids or agree.max() < LEADER_LANES:
                    if len(ids) == len(sketches):
                        sketches = np.concatenate([sketches, np.empty_like(sketches)])
                        joined = np.concatenate([joined, np.empty_like(joined)])
                    sketches[len(ids)] = lanes[row]
                    joined[len(ids)] = parts[0] if len(parts) else len(ids)
                    ids.append(node)
        new = [e for e in edges if e not in sent]
        sent = set(new) if len(sent) > 1_000_000 else sent | set(new)
        yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in new], pa.int64()), pa.array([b for _, b in new], pa.int64())],
                                         ["a", "b"])


def similar_sets(sets: list[np.ndarray], similarity_pct: int = SIMILARITY_PCT) -> list[tuple[int, int]]:
    """Links that connect exactly the sets that Jaccard links of at least the given percentage connect."""
    order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
    sizes = np.array([len(sets[i]) for i in order])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    _, codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    width = int(codes.max()) + 1
    groups = max(1, min(-(-len(sets) // GROUP), MATRIX_CELLS // width))
    bounds = np.linspace(0, len(sets), groups + 1).astype(int)
    matrix = np.zeros((groups, width), bool)
    for g in range(groups):
        matrix[g, codes[starts[bounds[g]]:starts[bounds[g + 1]]]] = True
    waiting, query, links = np.ones(len(sets), bool), np.zeros(width, bool), []
    for seed in range(len(sets)):
        todo = [seed] if waiting[seed] else []
        waiting[seed] = False
        while todo:
            at = todo.pop()
            own = codes[starts[at]:starts[at + 1]]
            query[own] = True
            bound = matrix[:, own].sum(1)
            for g in np.flatnonzero(100 * bound >= similarity_pct * len(own)):
                first, last = bounds[g], bounds[g + 1]
                if not waiting[first:last].any():
                    continue
                shared = np.add.reduceat(query[codes[starts[first]:starts[last]]], starts[first:last] - starts[first], dtype=np.int64)
                joined = 100 * shared >= similarity_pct * (len(own) + sizes[first:last] - shared)
                for other in np.flatnonzero(joined & waiting[first:last]) + first:
                    waiting[other] = False
                    links.append((order[at], order[other]))
                    todo.append(int(other))
            query[own] = False
    return links


def _search(batches):
    """Links within each block of a family; rows arrive sorted by family and block."""
    hasher, key, nodes, sets = ShingleHasher(), None, [], []

    def found():
        pairs = similar_sets(sets) if len(sets) > 1 else []
        return [nodes[a] for a, _ in pairs], [nodes[b] for _, b in pairs]

    for batch in batches:
        left, right = [], []
        for *block, node, text in zip(*(batch[c].to_pylist() for c in ("family", "i", "j", "node", "text")), strict=True):
            if block != key:
                for out, ends in zip((left, right), found(), strict=True):
                    out += ends
                key, nodes, sets = block, [], []
            nodes.append(node)
            sets.append(hasher.distinct(text))
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])
    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found()], ["a", "b"])


def link_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, text_key (a hash of the text), n_shingles and component_id."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), utf8("text").alias("text"))
    folder = new_run_folder(spark, "shingles")
    texts.mapInArrow(
        _sketch, "doc_id long, text_key long, n_shingles long, digest binary, keys array<long>, sketch binary"
    ).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    usable = sketches.where(F.col("digest").isNotNull() & F.col("doc_id").isNotNull())
    usable.groupBy("digest").agg(F.min_by(F.struct("doc_id", "text_key", "keys", "sketch"), F.struct("doc_id", "text_key")).alias("s")
                                 ).select("digest", "s.*").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    # Ids may repeat over different texts, so sets are numbered by a hash of both.
    node = F.xxhash64("doc_id", "text_key").alias("node")
    keyed = sets.select(node, "sketch", F.explode("keys").alias("key"))
    families = connected_components(
        keyed.repartition("key").sortWithinPartitions("key", "node").mapInArrow(_families, "a long, b long")
    ).withColumnRenamed("component", "family").checkpoint()
    blocks = families.groupBy("family").agg(F.ceil(F.count("node") / BLOCK).cast("int").alias("blocks"))
    part = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = (
        families.join(blocks, "family").withColumn("part", part)
        .withColumn("with", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
            F.array_except(F.sequence(F.lit(0), F.col("blocks") - 1), F.array("part")))))
        .select("node", "family", F.least("part", "with").alias("i"), F.greatest("part", "with").alias("j"))
    )
    candidates = texts.select(node, "text").join(members, "node").dropDuplicates(["node", "family", "i", "j"])
    links = candidates.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j", "node").mapInArrow(
        _search, "a long, b long").checkpoint()
    classes = connected_components(links)
    ids = sets.select("digest", "doc_id", node).join(classes, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    lowest = ids.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = ids.join(lowest, "component").select("digest", "component_id")
    return sketches.join(ids, "digest", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """Documents without near-duplicates: of each group the one with the smallest id stays.

    All columns are kept.  Repeated rows count as copies; documents that link with nothing stay.
    """
    links = link_documents(docs)
    # Of several texts with the group's smallest id, the one with the smallest hash stays.
    first = links.where(F.col("n_shingles") > 0).groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id"), F.col("text_key"))).alias("first"))
    gone = (
        links.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()).join(first, "component_id")
        .where(F.struct("doc_id", "text_key") != F.col("first")).select("doc_id", "text_key").distinct()
    )
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"].cast("long").alias("doc_id"),
                        F.xxhash64(docs["text"]).alias("text_key"))
    kept = keyed.join(gone, ["doc_id", "text_key"], "left_anti")
    named = kept.where(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id", "text_key"])
    return named.unionByName(kept.where(F.col("doc_id").isNull())).select("row.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return link_documents(spark.read.parquet(f"{root}/documents.parquet")).drop("text_key")
