"""Removal of byte passages that occur more than once in a corpus.

A byte goes if it is covered by a string of ``LENGTH`` bytes that also starts elsewhere, in the
same text or another.  The search sorts suffixes, but only those that can matter:

1. Every ``LENGTH``-byte string has a leader, the place of its ``GRAM`` bytes with the smallest
   hash.  Equal strings have equal leaders, so suffixes from leaders suffice, about one in 180.
   Leaders whose bytes occur once are dropped.
2. Each task sorts its suffixes, with what precedes them as payload, and writes runs in front
   coding: only what differs from the previous suffix is exchanged.  Suffixes with equal
   surroundings settle each other on the spot and travel once.
3. A loser tree merges the runs of each partition.  It keeps the common prefix of every waiting
   suffix with the last one returned, so known prefixes are never compared again, and the common
   prefixes of sorted neighbours come for free.
4. Within suffixes that share a leader, the best partner is the nearest in order of what follows
   or of what precedes, so no pairs are formed.

A leader at more than ``HOT_PLACES`` places would fill a task with its suffixes.  For those few,
the bytes of all strings they lead are compared as a whole first.  Of those that differ, every
``LENGTH``-byte string is counted by its digest, which combines before the shuffle and spreads over
all tasks.  Both ways remove the same bytes.

Equal texts are searched once.  Null texts stay null and count as empty.  Texts shorter than
``LENGTH`` bytes lose nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm.text import utf8
from fxloom.sources.tables import new_run_folder

LENGTH = 400
GRAM = 32
#: Merges for each shuffle partition; more of them mean smaller ones.
MERGES = 8
#: The most suffixes of one leader that a merge holds and compares.
HOT_PLACES = 2_000
#: Strings of hot leaders handed on at a time.
WINDOW_CHUNK = 100_000

_CODES = np.random.default_rng(20_240_502).integers(0, 1 << 64, 256, np.uint64)
_BASE = 0xD1342543DE82EF95


def window_leaders(text: bytes, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``length`` bytes in a text the place of its leader, and the hashes at all places."""
    if len(text) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = _CODES[np.frombuffer(text, np.uint8)]
    # Doubling: the hash of 2n bytes follows from those of its halves.
    hashes, size = codes, 1
    while size < gram:
        hashes = hashes[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + hashes[size:]
        size *= 2
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    # Hash above, place below: the leftmost of equal hashes is the smallest.
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width = length - gram + 1
    padded = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(ranked)] = ranked
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    last = len(ranked) - width + 1
    places = np.minimum(ahead[:last], behind[width - 1:width - 1 + last]) & np.uint64(0xFFFFFFFF)
    return places.astype(np.int64), hashes.view(np.int64)


def leaders(text: bytes, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """Places of all leaders of a text and the hashes of their bytes."""
    led, hashes = window_leaders(text, length, gram)
    places = np.unique(led)
    return places, hashes[places]


def common(left: bytes, right: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no look."""
    size = min(len(left), len(right))
    differ = int.from_bytes(left[known:size], "big") ^ int.from_bytes(right[known:size], "big")
    return size - (differ.bit_length() + 7) // 8


def front_code(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Of sorted suffixes, what each shares with the one before and what follows that."""
    shared = [0, *(common(a, b) for a, b in zip(suffixes, suffixes[1:], strict=False))]
    return shared[:len(suffixes)], [s[n:] for s, n in zip(suffixes, shared, strict=False)]


def decode(shared: list[int], rests: list[bytes]) -> list[bytes]:
    suffixes, last = [], b""
    for n, rest in zip(shared, rests, strict=True):
        last = last[:n] + rest
        suffixes.append(last)
    return suffixes


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """(run, place in the run, prefix shared with the suffix before) of all suffixes in sorted order.

    ``runs`` hold shared prefixes and full suffixes.  A node of the tree keeps the loser of its
    match; ``known`` is what a waiting suffix shares with the last winner.
    """
    runs = [r for r in runs]
    size = len(runs)
    place, known, tree = [0] * size, [0] * size, [-1] * size

    def match(a: int, b: int) -> tuple[int, int]:
        if place[a] >= len(runs[a][1]):
            return b, a
        if place[b] >= len(runs[b][1]):
            return a, b
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        left, right = runs[a][1][place[a]], runs[b][1][place[b]]
        same = common(left, right, known[a])
        winner, loser = (a, b) if left[same:same + 1] <= right[same:same + 1] else (b, a)
        known[loser] = same
        return winner, loser

    def build(node: int) -> int:
        if node >= size:
            return node - size
        winner, tree[node] = match(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1) if size else -1
    while size and place[winner] < len(runs[winner][1]):
        yield winner, place[winner], known[winner]
        place[winner] += 1
        if place[winner] < len(runs[winner][1]):
            known[winner] = runs[winner][0][place[winner]]
        node = (winner + size) // 2
        while node:
            winner, tree[node] = match(winner, tree[node])
            node //= 2


def reaches(after: list[bytes], shared: list[int], before: list[bytes], length: int = LENGTH) -> list[tuple[int, int]]:
    """How far repeated strings reach back and ahead from each of some suffixes with one leader.

    ``after`` is sorted and ``shared`` its common prefixes; ``before`` holds the preceding bytes,
    last first.  A partner counts if what both sides share adds up to ``length``.
    """
    size = len(after)
    order = sorted(range(size), key=before.__getitem__)
    back = [0, *(common(before[a], before[b]) for a, b in zip(order, order[1:], strict=False)), 0]
    ahead = [0, *shared[1:], 0]
    rank = {x: i for i, x in enumerate(order)}

    def best(at: int, links: list[int], members, own, other_side: list[bytes], most: int) -> int:
        """The longest shared part on one side of a partner whose parts add up."""
        low, high, down, up = at, at + 1, links[at], links[at + 1]
        while max(down, up) and max(down, up) + most >= length:
            if down >= up:
                low -= 1
                partner, part, down = members[low], down, min(down, links[low])
            else:
                partner, part, up = members[high], up, min(up, links[high + 1])
                high += 1
            if part + common(other_side[own], other_side[partner]) >= length:
                return part
        return 0

    found = []
    for x in range(size):
        i = rank[x]
        most_ahead, most_back = max(ahead[x], ahead[x + 1]), max(back[i], back[i + 1])
        left = best(i, back, order, x, after, most_ahead) if most_ahead + most_back >= length else 0
        # A partner may share nothing before the leader.
        right = best(x, ahead, range(size), x, before, most_back) if most_ahead + most_back >= length else 0
        found.append((left, right))
    return found


def _leader_rows(batches):
    for batch in batches:
        digests, places, hashes = [], [], []
        for digest, text in zip(batch["digest"].to_pylist(), batch["text"].to_pylist(), strict=True):
            at, gram = leaders(text)
            digests += [digest] * len(at)
            places.append(at)
            hashes.append(gram)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([*hashes, np.empty(0, np.int64)]).astype(np.int64)), pa.array(digests, pa.binary()),
            pa.array(np.concatenate([*places, np.empty(0, np.int64)]).astype(np.int64))], ["gram", "digest", "place"])


_PLACE_ARROW = pa.schema([("around", pa.binary()), ("digest", pa.binary()), ("start", pa.int64())])


def _hot_places(batches, hot: np.ndarray):
    """Every place of the given leaders: the bytes of all strings of ``LENGTH`` bytes it leads, and where they start."""
    for batch in batches:
        rows = []
        for digest, text in zip(batch["digest"].to_pylist(), batch["text"].to_pylist(), strict=True):
            led, hashes = window_leaders(text)
            # Leaders never step back, so the strings of each start in a row.
            places, first, n = np.unique(led, return_index=True, return_counts=True)
            is_hot = np.isin(hashes[places], hot)
            rows += [{"around": text[at:at + size - 1 + LENGTH], "digest": digest, "start": at}
                     for at, size in zip(first[is_hot].tolist(), n[is_hot].tolist(), strict=True)]
        yield pa.RecordBatch.from_pylist(rows, schema=_PLACE_ARROW)


def _hot_windows(batches):
    """Digest and start of every string of ``LENGTH`` bytes in the surroundings of hot leaders."""
    names = ["window", "digest", "place", "start", "alone"]
    columns: list[list] = [[] for _ in names]
    for batch in batches:
        for row in batch.to_pylist():
            around, n = row["around"], len(row["around"]) - LENGTH + 1
            columns[0] += [hashlib.blake2b(around[at:at + LENGTH], digest_size=16).digest() for at in range(n)]
            columns[1] += [row["digest"]] * n
            columns[2] += [row["start"]] * n
            columns[3] += range(row["start"], row["start"] + n)
            columns[4] += [row["alone"]] * n
            if len(columns[0]) >= WINDOW_CHUNK:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)
                columns = [[] for _ in names]
    if columns[0]:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _hot_spans(texts: DataFrame, hot: np.ndarray, folder: str) -> DataFrame:
    """Removals around hot leaders: from the first to the last repeated string that each of them leads.

    Where all surroundings of a leader repeat, so does every string in them.  Only different surroundings
    are compared string by string.
    """
    spark = texts.sparkSession
    # Copies of a text have the same places.
    texts.select("digest", "text").mapInArrow(
        lambda batches: _hot_places(batches, hot), "around binary, digest binary, start long").distinct().write.parquet(
        f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    place = F.struct("digest", "start")
    places.groupBy("around").agg(F.min(place).alias("a"), F.max(place).alias("b")).select(
        "around", "a.digest", "a.start", (F.col("a") == F.col("b")).alias("alone")).write.parquet(f"{folder}/different")
    different = spark.read.parquet(f"{folder}/different")
    whole = places.join(different.where(~F.col("alone")).select("around"), "around").select(
        "digest", F.col("start").alias("first"), (F.col("start") + F.length("around")).alias("last"))
    different.mapInArrow(_hot_windows, "window binary, digest binary, place long, start long, alone boolean").write.parquet(
        f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    repeated = windows.groupBy("window").agg(F.min(place).alias("a"), F.max(place).alias("b")).where(F.col("a") != F.col("b"))
    return whole.unionByName(windows.where("alone").join(repeated.select("window"), "window").groupBy("digest", "place").agg(
        F.min("start").alias("first"), (F.max("start") + LENGTH).alias("last")).drop("place"))


_RUN_ARROW = pa.schema([
    ("part", pa.int32()), ("shared", pa.list_(pa.int32())), ("rests", pa.list_(pa.binary())),
    ("before", pa.list_(pa.binary())), ("digests", pa.list_(pa.binary())), ("places", pa.list_(pa.int64())),
    ("digest", pa.binary()), ("first", pa.int64()), ("last", pa.int64()),
])
_RUN_SCHEMA = (
    "part int, shared array<int>, rests array<binary>, before array<binary>, digests array<binary>, places array<long>, "
    "digest binary, first long, last long"
)


def _sorted_runs(batches, merges: int):
    """Sorted front-coded runs for each merge, and removals settled within the task."""
    for batch in batches:
        parts: dict[int, dict[tuple[bytes, bytes], tuple[bytes, int]]] = {}
        settled: dict[bytes, set[tuple[int, int]]] = {}
        for digest, text, places in zip(batch["digest"].to_pylist(), batch["text"].to_pylist(), batch["places"].to_pylist(), strict=True):
            for place in places:
                after = text[place:place + LENGTH]
                before = text[max(0, place - LENGTH + GRAM):place][::-1]
                group = parts.setdefault(int.from_bytes(hashlib.blake2b(after[:GRAM], digest_size=4).digest(), "big") % merges, {})
                seen = group.setdefault((after, before), (digest, place))
                if seen != (digest, place) and len(after) + len(before) >= LENGTH:
                    for owner, at in ((digest, place), seen):
                        settled.setdefault(owner, set()).add((at - len(before), at + len(after)))
        out = [
            {"part": int.from_bytes(digest[:4], "big") % merges, "digest": digest, "first": first, "last": last}
            for digest, spans in settled.items() for first, last in joined(spans)
        ]
        for part, group in parts.items():
            keys = sorted(group)
            shared, rests = front_code([after for after, _ in keys])
            out.append({"part": part, "shared": shared, "rests": rests, "before": [b for _, b in keys],
                        "digests": [group[k][0] for k in keys], "places": [group[k][1] for k in keys]})
        yield pa.RecordBatch.from_pylist(out, schema=_RUN_ARROW)


_SPAN_ARROW = pa.schema([("digest", pa.binary()), ("first", pa.int64()), ("last", pa.int64())])


def _merge_parts(batches):
    """Removals found by merging all runs of a part, and those settled before; rows arrive sorted by part."""
    part, runs = None, []
    for batch in batches:
        yield batch.filter(pc.field("digest").is_valid()).select(_SPAN_ARROW.names)
        for row in batch.filter(pc.field("digest").is_null()).to_pylist():
            if row["part"] != part:
                yield from _removals(runs)
                part, runs = row["part"], []
            runs.append(row)
    yield from _removals(runs)


def _removals(runs: list[dict]):
    decoded = [(r["shared"], decode(r["shared"], r["rests"])) for r in runs]
    out = {"digest": [], "first": [], "last": []}

    def finish(group):
        if len(group) < 2:
            return
        far = reaches([decoded[r][1][i] for r, i, _ in group], [n for _, _, n in group], [runs[r]["before"][i] for r, i, _ in group])
        for (r, i, _), (left, right) in zip(group, far, strict=True):
            if right:
                out["digest"].append(runs[r]["digests"][i])
                out["first"].append(runs[r]["places"][i] - left)
                out["last"].append(runs[r]["places"][i] + right)

    group = []
    for item in merge_runs(decoded):
        if item[2] < GRAM:
            finish(group)
            group = []
        group.append(item)
    finish(group)
    yield pa.RecordBatch.from_pydict(out, schema=_SPAN_ARROW)


def joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of (first, end) as maximal runs."""
    runs: list[list[int]] = []
    for first, last in sorted(spans):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], last)
        else:
            runs.append([first, last])
    return [(a, b) for a, b in runs]


_KEPT_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()),
    ("removed", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
])


def _cut(batches):
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            text = row["text"]
            runs = [(0, len(text))] if row["copies"] > 1 and len(text) >= LENGTH else joined(
                (s["first"], s["last"]) for s in row["spans"] or [])
            edges = [0, *(x for run in runs for x in run), len(text)]
            out.append({"doc_id": row["doc_id"], "n_bytes": len(text), "removed": [{"first": a, "last": b} for a, b in runs],
                        "kept": b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))})
        yield pa.RecordBatch.from_pylist(out, schema=_KEPT_ARROW)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document the bytes that are left and the removed runs, as first byte and end."""
    folder = new_run_folder(docs.sparkSession, "passages")
    spark = docs.sparkSession
    # Never null, so both joins by digest ask for the same exchange and texts are shuffled once.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text")).withColumn(
        "digest", F.coalesce(F.unhex(F.md5("text")), F.lit(b"")))
    texts.select("digest", "text").mapInArrow(_leader_rows, "gram long, digest binary, place long").distinct().write.parquet(
        f"{folder}/leaders")
    found = spark.read.parquet(f"{folder}/leaders")
    found.groupBy("gram").agg(F.count("place").alias("n")).where(F.col("n") > 1).write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")
    hot = repeated.where(F.col("n") > HOT_PLACES).select("gram").toArrow()["gram"].to_numpy()
    places = found.join(repeated.where(F.col("n") <= HOT_PLACES).select("gram"), "gram").groupBy("digest").agg(
        F.collect_list("place").alias("places"))
    copies = texts.groupBy("digest").agg(F.count("digest").alias("copies"), F.min("doc_id").alias("rep"))
    wanted = places.join(copies, "digest").select(F.col("digest"), F.col("rep"), "places")
    # One text of each digest is searched.  The difference keeps the ids out of the join's keys.
    first = F.coalesce(F.col("doc_id") - F.col("rep"), F.lit(0)) == 0
    one = texts.join(wanted, "digest").where(first).select("digest", "text", "places")
    merges = MERGES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = one.mapInArrow(lambda batches: _sorted_runs(batches, merges), _RUN_SCHEMA)
    found = runs.repartition("part").sortWithinPartitions("part").mapInArrow(
        _merge_parts, "digest binary, first long, last long")
    if len(hot):
        found = found.unionByName(_hot_spans(texts, hot, f"{folder}/hot"))
    spans = found.groupBy("digest").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    about = copies.join(spans, "digest", "left").where((F.col("copies") > 1) | F.col("spans").isNotNull()).drop("rep")
    return texts.join(about, "digest", "left").select(
        "doc_id", "text", F.coalesce("copies", F.lit(1)).alias("copies"), "spans"
    ).mapInArrow(_cut, "doc_id long, n_bytes long, kept binary, removed array<struct<first: long, last: long>>")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    kept = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["last"] - x["first"])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
