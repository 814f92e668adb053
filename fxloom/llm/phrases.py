"""Phrase mining: words of a language that stand together far more often than chance.

Texts are turned once into streams of 64-bit word hashes, with a zero wherever a phrase may not continue.
Phrases of two and three words become candidates by the Apriori rule: no phrase occurs more often than its
parts, so only pairs of frequent words and triples of frequent pairs are summed.  What is frequent travels as a
bitmap of fixed size, which may let a phrase too many pass but never loses one.

Candidates and their parts then go into double-array tries.  Each trie is broadcast; numpy moves all positions of a
stream through it at once, one level after the other, and counts the states that they reach.  The summed
counts of one trie hold the frequency of every candidate in it together with those of its parts, so scores need no
joins on common words.  A trie holds at most ``TRIE_PHRASES`` candidates, which bounds what is broadcast; a
corpus with more candidates is scanned once for each trie.

A null language is ``und``; null texts are empty.  Rows may repeat; each counts.  An empty table gives no
phrases.  Two words are confused if their hashes agree, which among ten million words has odds below one in
a hundred thousand.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxloom.llm.text import utf8
from fxloom.sources.tables import new_run_folder

TRIE_PHRASES = 1_000_000
#: Bytes of text hashed at once.
SLICE = 1 << 20
#: Words in a stored row, and bytes that a reader takes at once.
ROW_WORDS = 1 << 13
ROW_GROUP = 1 << 24
#: The bitmap of frequent words or pairs takes 8 MB.
BITMAP_BITS = 26

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_LETTERS = bytes.maketrans(_BREAKS + b"\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n" * len(_BREAKS) + b" abcdefghijklmnopqrstuvwxyz")
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[[10, 32]] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_BLEND = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spreads differences over all 64 bits; different numbers stay different."""
    h = (h ^ (h >> np.uint64(30))) * _BLEND
    return h ^ (h >> np.uint64(31))


def hash_words(text: bytes, salt: int) -> tuple[np.ndarray, list[tuple[bytes, int, int]]]:
    """The stream of word hashes of a lower-cased text, and its distinct words with hash and count.

    A word's hash is a polynomial of its bytes, so that one pass over the text hashes all words.
    """
    streams, found, low = [], [], 0
    while low < len(text):
        high = low + SLICE
        if high < len(text):
            # Words stay whole: end behind the last separator, or behind the first one if a word is longer.
            high = max(text.rfind(b" ", low, high), text.rfind(b"\n", low, high)) + 1
            if not high:
                ends = [e for e in (text.find(b" ", low + SLICE), text.find(b"\n", low + SLICE)) if e >= 0]
                high = min(ends, default=len(text) - 1) + 1
        data = np.frombuffer(text[low:high], np.uint8)
        low = high
        inside = (data != 32) & (data != 10)
        begins = inside & ~np.append(False, inside[:-1])
        starts = np.flatnonzero(begins)
        events = np.flatnonzero(begins | (data == 10))
        stream = np.zeros(len(events), np.uint64)
        if len(starts):
            powers = np.cumprod(np.full(len(data), _STEP))
            sums = np.add.reduceat(_BYTES[data] * powers, starts)
            back = np.cumprod(np.full(len(data), _BACK))[starts]
            hashes = _mixed((sums * back) ^ np.uint64(salt))
            hashes[hashes == 0] = 1
            stream[begins[events]] = hashes
            distinct, first, count = np.unique(hashes, return_index=True, return_counts=True)
            ends = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
            raw = data.tobytes()
            words = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
            found.extend(zip(words, distinct.view(np.int64).tolist(), count.tolist(), strict=True))
        streams.append(stream)
    return np.concatenate(streams) if streams else np.zeros(0, np.uint64), found


_WORD = {"word": pa.binary(), "hash": pa.int64(), "n": pa.int64()}


def encode(docs: DataFrame) -> DataFrame:
    """Stored streams: ``lang``, ``stream`` (64-bit word hashes) and the ``words`` behind them."""

    def row(lang, texts):
        salt = int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")
        stream, words = hash_words(b"\n".join(texts) + b"\n", salt)
        values = [pa.array(v, t) for v, t in zip(zip(*words, strict=True), _WORD.values(), strict=True)]
        listed = pa.StructArray.from_arrays(values or [pa.array([], t) for t in _WORD.values()], list(_WORD))
        # Many short rows, because readers hold thousands of rows at once.
        breaks = np.flatnonzero(stream == 0) + 1
        cuts = np.unique(breaks[np.searchsorted(breaks, np.arange(ROW_WORDS, len(stream), ROW_WORDS))])
        parts = [part.tobytes() for part in np.split(stream, cuts) if len(part)]
        return pa.RecordBatch.from_arrays([
            pa.array([lang] * len(parts)), pa.array(parts, pa.binary()),
            pa.ListArray.from_arrays([0] + [len(listed)] * len(parts), listed),
        ], ["lang", "stream", "words"])

    def rows(batches):
        waiting: dict[str, list[bytes]] = {}
        sizes = Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                text = text.as_py().translate(_LETTERS)
                waiting.setdefault(lang, []).append(text)
                sizes[lang] += len(text) + 1
                if sizes[lang] >= SLICE:
                    yield row(lang, waiting.pop(lang))
                    del sizes[lang]
        for lang, texts in waiting.items():
            yield row(lang, texts)

    folder = f"{new_run_folder(docs.sparkSession, 'streams')}/streams"
    docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), utf8("text").alias("text")).mapInArrow(
        rows, "lang string, stream binary, words array<struct<word binary, hash long, n long>>"
    ).write.option("compression", "zstd").option("parquet.block.size", ROW_GROUP).parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _joined(batches):
    """Language and stream of up to 16 neighbouring rows that share a language; every row ends with a zero."""
    for batch in batches:
        rows = zip(batch["lang"].to_pylist(), range(len(batch)), strict=True)
        for (lang, _), group in groupby(rows, key=lambda row: (row[0], row[1] // 16)):
            yield lang, np.concatenate([np.frombuffer(batch["stream"][i].as_buffer(), np.uint64) for _, i in group])


def _spots(a: np.ndarray, b: np.ndarray | None = None) -> np.ndarray:
    """The bit of each word ``a``, or of each pair ``a``, ``b``."""
    return (a if b is None else a ^ (b >> np.uint64(7))) & np.uint64((1 << BITMAP_BITS) - 1)


def _bitmap(frame: DataFrame, a: str, b: str | None = None) -> np.ndarray:
    """A bitmap of fixed size in which every row of ``frame`` sets one bit."""
    spot = F.col(a).bitwiseXOR(F.shiftrightunsigned(b, 7)) if b else F.col(a)
    spot = spot.bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
    parts = frame.groupBy(F.shiftright(spot, 15).alias("part")).agg(F.bitmap_construct_agg(spot.bitwiseAND(F.lit(32767))).alias("bits"))
    bits = np.zeros((1 << BITMAP_BITS) >> 3, np.uint8)
    for row in parts.toLocalIterator():
        bits[row["part"] << 12:(row["part"] + 1) << 12] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _in_bitmap(bits: np.ndarray, spots: np.ndarray) -> np.ndarray:
    return (bits[spots >> np.uint64(3)] >> (spots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _frequent(streams: DataFrame, bits: np.ndarray, size: int, min_count: int) -> DataFrame:
    """Phrases of ``size`` words whose parts all stand in the bitmap, with at least ``min_count`` places."""
    shared = streams.sparkSession.sparkContext.broadcast(bits)
    names = ["a", "b", "c"][:size]

    def places(batches):
        for lang, stream in _joined(batches):
            if size == 2:
                good = (stream != 0) & _in_bitmap(shared.value, _spots(stream))
            else:
                good = (stream[:-1] != 0) & (stream[1:] != 0) & _in_bitmap(shared.value, _spots(stream[:-1], stream[1:]))
            at = np.flatnonzero(good[:-1] & good[1:])
            key = np.zeros(len(at), np.uint64)
            for i in range(size):
                key = _mixed(key * _STEP + stream[at + i])
            _, first, count = np.unique(key, return_index=True, return_counts=True)
            at = at[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), *(pa.array(stream[at + i].view(np.int64)) for i in range(size)),
                 pa.array(count.astype(np.int64))], ["lang", *names, "n"])

    schema = ", ".join(["lang string", *(f"{c} long" for c in names), "n long"])
    return streams.select("lang", "stream").mapInArrow(places, schema).groupBy("lang", *names).agg(
        F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Trie:
    """A double-array trie over word hashes; a word is three steps of eight bits of its number."""

    WIDTH = 256

    def __init__(self, words: np.ndarray, base: np.ndarray, check: np.ndarray):
        self.words, self.base, self.check = words, base, check

    @classmethod
    def of(cls, phrases: np.ndarray) -> Trie:
        """``phrases``: rows of three hashes, zero behind the last word.  The phrases' ends are included as well."""
        parts = np.concatenate([phrases, np.pad(phrases[:, 1:], ((0, 0), (0, 1))), np.pad(phrases[:, 2:], ((0, 0), (0, 2)))])
        words = np.unique(parts[parts != 0])
        parts = np.unique(parts[parts[:, 0] != 0], axis=0)
        numbers = np.searchsorted(words, parts)
        node, parents, digits, nodes = np.zeros(len(parts), np.int64), [], [], 1
        for level in range(3 * parts.shape[1]):
            kept = parts[:, level // 3] != 0
            parts, numbers, node = parts[kept], numbers[kept], node[kept]
            key = node * cls.WIDTH + (numbers[:, level // 3] >> (16 - 8 * (level % 3)) & 255)
            edges, inverse = np.unique(key, return_inverse=True)
            parents.append(edges // cls.WIDTH)
            digits.append(edges % cls.WIDTH)
            node, nodes = nodes + inverse, nodes + len(edges)
        parents, digits = np.concatenate(parents), np.concatenate(digits)
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        bases = cls._displace(first, digits)
        slots = np.append(0, np.repeat(bases, np.diff(first, append=len(digits))) + digits)
        size = int(slots.max(initial=0)) + 2 * cls.WIDTH
        base, check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        base[slots[parents[first]]] = bases
        check[slots[1:]] = slots[parents]
        return cls(words, base, check)

    @classmethod
    def _displace(cls, first: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """A base for each node, so that no two children of any nodes share a slot."""
        rng, sizes = np.random.default_rng(1), np.diff(first, append=len(digits))
        bases = np.zeros(len(first), np.int64)
        # Nodes with many children get stretches of their own, smaller ones try places between them at random.
        large = np.flatnonzero(sizes > 16)
        bases[large] = 1 + cls.WIDTH * np.arange(len(large))
        room = 1 + cls.WIDTH * len(large)
        used = np.zeros(room + cls.WIDTH, bool)
        used[0] = True
        of = np.repeat(np.arange(len(first)), sizes)
        placed = sizes[of] > 16
        used[bases[of[placed]] + digits[placed]] = True
        for k in range(16, 1, -1):
            waiting = np.flatnonzero(sizes == k)
            while len(waiting):
                tried = rng.integers(1, room + 1, len(waiting))
                slots = tried[:, None] + digits[first[waiting][:, None] + np.arange(k)]
                owner = np.zeros(len(used), np.int32)
                owner[slots] = np.arange(len(waiting))[:, None]
                fits = ((owner[slots] == np.arange(len(waiting))[:, None]) & ~used[slots]).all(axis=1)
                bases[waiting[fits]] = tried[fits]
                used[slots[fits]] = True
                if fits.mean() < 0.3:
                    grown = cls.WIDTH + len(waiting) * k
                    room, used = room + grown, np.append(used, np.zeros(grown, bool))
                waiting = waiting[~fits]
        single = np.flatnonzero(sizes == 1)
        used = np.append(used, np.zeros(len(single) + cls.WIDTH, bool))
        free = np.flatnonzero(~used[cls.WIDTH:])[:len(single)] + cls.WIDTH
        bases[single] = free - digits[first[single]]
        return bases

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of words, -1 for those that stand in no phrase."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1).astype(np.int32)

    def advance(self, states: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The states after one more word each; -1 where the trie holds no such phrase."""
        states = np.where(numbers < 0, np.int32(-1), states)
        for shift in (16, 8, 0):
            slots = self.base[states] + (numbers >> shift & 255)
            states = np.where((states >= 0) & (self.check[slots] == states), slots, np.int32(-1))
        return states

    def count(self, streams) -> np.ndarray:
        """How often each state is reached from any place of the streams."""
        total, reached, n = np.zeros(len(self.base), np.int64), [], 0
        for stream in streams:
            numbers = np.append(self.numbers(stream), np.full(2, -1, np.int32))
            at = np.flatnonzero(numbers >= 0)
            states = np.zeros(len(at), np.int32)
            for step in range(3):
                states = self.advance(states, numbers[at + step])
                at, states = at[states >= 0], states[states >= 0]
                reached.append(states)
                n += len(states)
            if n > len(total) // 2:
                total += np.bincount(np.concatenate(reached), minlength=len(total))
                reached, n = [], 0
        return total + np.bincount(np.concatenate(reached), minlength=len(total)) if reached else total


def lowest_cut(whole: int, cuts: list[tuple[int, int]]) -> tuple[int, int, int]:
    """(left, right, score) of the cut with the lowest score in millionths; the first of equals."""
    scored = [(1_000_000 * whole * whole // (left * right), left, right) for left, right in cuts]
    score, left, right = min(scored, key=lambda s: s[0])
    return left, right, score


_SCORED = "lang string, a long, b long, c long, whole long, left long, right long, score long, absorbed array<struct<a long, b long>>"


def _scored(streams: DataFrame, candidates: DataFrame, part: int, share: int) -> DataFrame:
    """Candidates of one trie with their counts and score, and the pairs that triples absorb."""
    sc = streams.sparkSession.sparkContext
    mine = candidates.where(F.col("part") == part).select("lang", "a", "b", "c")
    hashes = mine.select("a", "b", "c").toArrow()
    trie = Trie.of(np.stack([hashes[c].to_numpy().view(np.uint64) for c in "abc"], axis=1))
    shared = sc.broadcast((trie.words, trie.base, trie.check))

    def count(batches):
        total = Trie(*shared.value).count(stream for _, stream in _joined(batches))
        state = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(state), pa.array(total[state])], ["state", "n"])

    sums = streams.select("lang", "stream").mapInArrow(count, "state long, n long").groupBy("state").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(trie.base), np.int64)
    counts[sums["state"].to_numpy()] = sums["n"].to_numpy()
    totals = sc.broadcast(counts)

    def score(batches):
        trie, counts = Trie(*shared.value), totals.value
        for batch in batches:
            hashes = [batch[c].to_numpy().view(np.uint64) for c in "abc"]
            numbers = [trie.numbers(h) for h in hashes]

            def places(*words):
                states = np.zeros(len(numbers[0]), np.int32)
                for w in words:
                    states = trie.advance(states, numbers[w])
                return np.where(states >= 0, counts[states], 0).tolist()

            rows = []
            for a, b, c, x, y, z, xy, yz, xyz in zip(
                    *(h.view(np.int64).tolist() for h in hashes), places(0), places(1), places(2), places(0, 1), places(1, 2),
                    places(0, 1, 2), strict=True):
                if c:
                    absorbed = [{"a": p, "b": q} for p, q, n in ((a, b, xy), (b, c, yz)) if 100 * xyz >= share * n]
                    rows.append((xyz, *lowest_cut(xyz, [(x, yz), (xy, z)]), absorbed))
                else:
                    rows.append((xy, *lowest_cut(xy, [(x, y)]), []))
            made = list(zip(*rows, strict=True)) or [[]] * 5
            pairs = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(v, pa.int64()) for v in made[:4]), pa.array(made[4], pairs)],
                [*batch.schema.names, "whole", "left", "right", "score", "absorbed"])

    return mine.mapInArrow(score, _SCORED)


def _spelled(top: DataFrame, words: DataFrame) -> DataFrame:
    """Adds ``phrase``: the words of a row's hashes."""
    wanted = top.select(F.explode(F.array("a", "b", "c")).alias("hash")).distinct()
    known = words.join(wanted, "hash", "left_semi").select("hash", F.col("word").cast("string").alias("word"))
    for c in "abc":
        top = top.join(known.select(F.col("hash").alias(c), F.col("word").alias(f"word_{c}")), c, "left")
    return top.withColumn("phrase", F.concat_ws(" ", "word_a", "word_b", "word_c"))


def collocations(docs: DataFrame, min_count: int = 10, absorb_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two and three words in each language of ``docs`` (``lang``, ``text``).

    A phrase of ``a`` places whose parts have ``l`` and ``r`` places scores a*a/(l*r) in millionths at its
    weakest cut.  A pair gives way to a triple around it that has ``absorb_percent`` of its places.
    """
    spark = docs.sparkSession
    streams, run = encode(docs), new_run_folder(docs.sparkSession, "phrases")
    streams.select("lang", F.explode("words").alias("w")).groupBy("lang", "w.word", "w.hash").agg(
        F.sum("w.n").alias("n")).write.parquet(f"{run}/words")
    words = spark.read.parquet(f"{run}/words")
    _frequent(streams, _bitmap(words.where(F.col("n") >= min_count), "hash"), 2, min_count).write.parquet(f"{run}/pairs")
    pairs = spark.read.parquet(f"{run}/pairs")
    _frequent(streams, _bitmap(pairs, "a", "b"), 3, min_count).write.parquet(f"{run}/triples")
    phrases = pairs.withColumn("c", F.lit(0).cast("long")).unionByName(spark.read.parquet(f"{run}/triples"))
    tries = -(-phrases.count() // TRIE_PHRASES)
    candidates = phrases.withColumn("part", F.pmod(F.xxhash64("a", "b", "c"), F.lit(max(tries, 1))))
    spark.createDataFrame([], _SCORED).write.parquet(f"{run}/scored")
    for part in range(tries):
        _scored(streams, candidates, part, absorb_percent).write.mode("append").parquet(f"{run}/scored")
    scored = spark.read.parquet(f"{run}/scored")
    absorbed = scored.select(F.explode("absorbed").alias("p")).select("p.*", F.lit(0).cast("long").alias("c")).distinct()
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("whole"))
    # Ties at the last rank stay until their spelling decides.
    leading = scored.drop("absorbed").join(absorbed, ["a", "b", "c"], "left_anti").withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top)
    placed = _spelled(leading, words).withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("whole"), "phrase"))).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return placed.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("whole").alias("a"), F.col("left").alias("l"),
        F.col("right").alias("r"), "n", "score")


def corpus_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
