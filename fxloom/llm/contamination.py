"""Removal of benchmark passages from training documents.

All benchmark items go into one generalised suffix automaton over their words.
Each document streams through it once; the automaton keeps the length of the
longest item passage that ends at the current word.  Where that length reaches
the window, the words of the window are leaked benchmark text.

A benchmark of at most ``SLICE_WORDS`` words is broadcast, and the documents are not
shuffled.  A larger one is cut into slices of that size, so that neither the
driver nor a task holds more than one automaton.  The documents are read once for each
slice, what the slices find is stored and united, and one join brings it to the documents.
An item longer than a slice is cut into pieces that share all but one word of a window.

Null or empty texts have no words.  An item with fewer words than the window
counts as one window of its own length; one without words matches nothing.
Repeated items count once per item id, and an item without an id is matched
but not listed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm.passages import joined
from fxloom.llm.text import WORD_PATTERN, utf8, words
from fxloom.sources.tables import new_run_folder

WINDOW = 10
MAX_COVERAGE = 0.5
#: An automaton of so many words takes about 350 MB.
SLICE_WORDS = 500_000

LEAK_SCHEMA = (
    "doc_id long, n_words long, n_hit long, spans array<struct<first: long, last: long>>, item_ids array<string>"
)


class PassageAutomaton:
    """Generalised suffix automaton of word sequences, asked for windows of a fixed length."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.codes: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        coded = []
        for item_id, item in items:
            sequence = [self.codes.setdefault(w, len(self.codes)) for w in item]
            coded.append((item_id, sequence))
            state = 0
            for code in sequence:
                state = self._append(state, code)
        self._mark(coded)

    @classmethod
    def restored(cls, parts: dict) -> PassageAutomaton:
        """An automaton from the attributes of another; tasks get those, as plain values."""
        automaton = cls.__new__(cls)
        vars(automaton).update(parts)
        return automaton

    def _state(self, length: int) -> int:
        self.next.append({})
        self.link.append(0)
        self.length.append(length)
        return len(self.length) - 1

    def _append(self, last: int, code: int) -> int:
        known = self.next[last].get(code)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, code, known)
        state, at = self._state(self.length[last] + 1), last
        while at != -1 and code not in self.next[at]:
            self.next[at][code] = state
            at = self.link[at]
        if at != -1:
            target = self.next[at][code]
            self.link[state] = target if self.length[target] == self.length[at] + 1 else self._split(at, code, target)
        return state

    def _split(self, at: int, code: int, target: int) -> int:
        copy = self._state(self.length[at] + 1)
        self.next[copy] = dict(self.next[target])
        self.link[copy], self.link[target] = self.link[target], copy
        while at != -1 and self.next[at].get(code) == target:
            self.next[at][code] = copy
            at = self.link[at]
        return copy

    def _mark(self, coded: list[tuple[str | None, list[int]]]) -> None:
        """For each state: the state of its last ``window`` words, and the short items that end there."""
        size = len(self.length)
        self.window_state = [-1] * size
        self.items: dict[int, set[str | None]] = {}
        self.short: list[tuple] = [()] * size
        for item_id, sequence in coded:
            if 0 < len(sequence) < self.window:
                state = 0
                for code in sequence:
                    state = self.next[state][code]
                self.short[state] += ((len(sequence), item_id),)
        for state in sorted(range(1, size), key=self.length.__getitem__):
            above = self.link[state]
            if self.length[state] >= self.window:
                self.window_state[state] = state if self.length[above] < self.window else self.window_state[above]
            self.short[state] += self.short[above]
        for item_id, sequence in coded:
            state = 0
            for position, code in enumerate(sequence, 1):
                state = self.next[state][code]
                if position >= self.window:
                    self.items.setdefault(self.window_state[state], set()).add(item_id)

    def scan(self, document: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Maximal runs of leaked words as (first, last), and the items they come from."""
        moves, link, length, short, window = self.next, self.link, self.length, self.short, self.window
        state = matched = 0
        spans: list[tuple[int, int]] = []
        found: set[str | None] = set()
        for position, code in enumerate(map(self.codes.get, document)):
            if code is None:
                state = matched = 0
                continue
            following = moves[state].get(code)
            while following is None and state:
                state = link[state]
                matched = length[state]
                following = moves[state].get(code)
            state, matched = following or 0, matched + 1 if following else 0
            reach = 0
            if matched >= window:
                reach = window
                found |= self.items[self.window_state[state]]
            for size, item_id in short[state]:
                if size <= matched:
                    reach = max(reach, size)
                    found.add(item_id)
            if reach:
                first = position - reach + 1
                while spans and spans[-1][1] >= first - 1:
                    first = min(first, spans.pop()[0])
                spans.append((first, position))
        return spans, found


Items = list[tuple[str | None, list[bytes]]]
Hits = list[tuple[list[tuple[int, int]], set[str | None]]]


def item_slices(items: DataFrame, window: int, size: int) -> Iterator[Items]:
    """All items with their words, in lists of at most ``size`` words; every window is whole in one of them."""
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), utf8("text").alias("text"))
    size = max(size, window)
    loaded, total = [], 0
    for row in rows.toLocalIterator():
        item = words(bytes(row["text"]))
        for first in range(0, max(1, len(item) - window + 1), size - window + 1):
            piece = item[first:first + size]
            if loaded and total + len(piece) > size:
                yield loaded
                loaded, total = [], 0
            loaded.append((row["item_id"], piece))
            total += len(piece)
    yield loaded


def _texts(batch: pa.RecordBatch, at: int) -> list[bytes]:
    return pc.fill_null(batch.column(at).cast(pa.binary()), b"").to_pylist()


_HIT_SCHEMA = "id string, digest binary, spans array<struct<first: long, last: long>>, item_ids array<string>"


def _scanned(
    docs: DataFrame, items: DataFrame, window: int, finish: Callable[[pa.RecordBatch, list[bytes], Hits], pa.RecordBatch], schema
) -> DataFrame:
    """What ``finish`` makes of each batch of documents, their texts and their leaked runs with the items."""
    context, at = docs.sparkSession.sparkContext, docs.columns.index("text")
    slices = item_slices(items, window, SLICE_WORDS)
    first, second = next(slices), next(slices, None)
    if second is None:
        shared = context.broadcast(vars(PassageAutomaton(first, window)))

        def scan(batches):
            automaton = PassageAutomaton.restored(shared.value)
            for batch in batches:
                texts = _texts(batch, at)
                yield finish(batch, texts, [automaton.scan(words(text)) for text in texts])

        return docs.mapInArrow(scan, schema)

    # What leaks depends on the text alone; the id only spreads copies over the tasks.
    key = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.unhex(F.md5(utf8("text"))).alias("digest")]
    folder = new_run_folder(docs.sparkSession, "leaks")
    for part in chain([first, second], slices):
        shared = context.broadcast(vars(PassageAutomaton(part, window)))
        docs.select(*key, utf8("text").alias("text")).mapInArrow(_slice_hits(shared), _HIT_SCHEMA).write.mode("append").parquet(folder)
        shared.destroy()
    hits = docs.sparkSession.read.schema(_HIT_SCHEMA).parquet(folder).groupBy("id", "digest").agg(
        F.flatten(F.collect_set("spans")).alias("spans"), F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *key).join(hits, ["id", "digest"], "left")

    def unite(batches):
        for batch in batches:
            united = [
                ([(a, b - 1) for a, b in joined((s["first"], s["last"] + 1) for s in spans or [])], set(item_ids or []))
                for spans, item_ids in zip(batch["spans"].to_pylist(), batch["item_ids"].to_pylist(), strict=True)
            ]
            own = pa.RecordBatch.from_struct_array(batch["row"])
            yield finish(own, _texts(own, at), united)

    return rows.select("row", "spans", "item_ids").mapInArrow(unite, schema)


def _slice_hits(shared):
    """Leaked runs and items of one slice, for the documents that have any."""
    def scan(batches):
        automaton = PassageAutomaton.restored(shared.value)
        for batch in batches:
            out = []
            for key, digest, text in zip(*(batch[c].to_pylist() for c in ("id", "digest", "text")), strict=True):
                spans, found = automaton.scan(words(text))
                if spans:
                    out.append({"id": key, "digest": digest, "spans": [{"first": a, "last": b} for a, b in spans],
                                "item_ids": sorted(x for x in found if x is not None)})
            yield pa.RecordBatch.from_pylist(out, schema=_HIT_ARROW)

    return scan


_HIT_ARROW = pa.schema([
    ("id", pa.string()), ("digest", pa.binary()),
    ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))), ("item_ids", pa.list_(pa.string())),
])


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Leaked word runs and their benchmark items, one row per document."""
    def report(batch, texts, hits):
        return pa.RecordBatch.from_pylist([
            {
                "doc_id": doc_id, "n_words": len(words(text)), "n_hit": sum(b - a + 1 for a, b in spans),
                "spans": [{"first": a, "last": b} for a, b in spans],
                "item_ids": sorted(x for x in found if x is not None),
            }
            for doc_id, text, (spans, found) in zip(batch["doc_id"].to_pylist(), texts, hits, strict=True)
        ], schema=_LEAK_ARROW)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    return _scanned(rows, items, window, report, LEAK_SCHEMA)


_LEAK_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()),
    ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
    ("item_ids", pa.list_(pa.string())),
])


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the given word runs; what stands between words of a run goes with it."""
    places = [m.span() for m in re.finditer(WORD_PATTERN, text)]
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at:places[first][0]])
        at = places[last][1]
    return b"".join([*kept, text[at:]])


def remove_leaks(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = MAX_COVERAGE
) -> DataFrame:
    """Documents with leaked passages cut out, all columns kept.

    A document of which more than ``max_coverage`` of the words are leaked is
    dropped.  Documents without leaks, null texts included, stay as they are.
    """
    at = docs.columns.index("text")

    def clean(batch, raw, hits):
        texts, keep = batch.column(at).to_pylist(), []
        for row, (spans, _) in enumerate(hits):
            leaked = sum(b - a + 1 for a, b in spans)
            keep.append(leaked <= max_coverage * len(words(raw[row])))
            if spans and keep[-1]:
                texts[row] = cut_words(raw[row], spans).decode()
        columns = batch.columns
        columns[at] = pa.array(texts, columns[at].type)
        return pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(pa.array(keep, pa.bool_()))

    return _scanned(docs, items, window, clean, docs.schema)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many words benchmark passages cover, and a digest of the leaked items."""
    leaks = find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return leaks.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
