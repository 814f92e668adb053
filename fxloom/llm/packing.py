"""Mixture-controlled packing of documents into fixed token windows.

Every source that fills at least one token of a window is a queue of tokens; smaller sources share queues, so
that together they keep their part of every window, however many there are.  Deficit round-robin serves the queues: in each
window a queue earns its share of the window, gets the whole tokens it has earned,
and carries the fraction over as a deficit.  Served tokens after k windows are
therefore the difference of two rounded running shares, so any task can compute
the tokens of any window without replaying the windows before it, and deficits
carry across windows and partitions alike.  When a queue runs empty the others share
its place; each such phase has its own shares.

Most words of a text are common ones.  They are found in a sample, encoded once and broadcast; tasks encode only what
else they meet.  The sample changes no result.

Documents are tokenised once into a stored table that also numbers each document's
place within its task and source.  The only other data exchanged are token totals
per task and source.

Null and empty texts consist of the end-of-document token.  A null source is a
source of its own.  Rows may repeat; each is packed.  An empty table gives no pieces.
"""

from __future__ import annotations

import os
import re
import struct
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxloom.llm.text import utf8
from fxloom.sources.tables import new_run_folder

WINDOW_TOKENS = 4096
END_OF_DOCUMENT = 2
MEMO_SIZE = 300_000
#: Tokens that a shared queue has in a window on average, so that hardly any has less than one.
SHARED_TOKENS = 4
COMMON_WORDS = 200_000
SAMPLE_DOCUMENTS = 20_000
#: ASCII punctuation between a letter or digit and the end of a word; apostrophes may belong to the word.
#: The look behind follows the first character, so that the search skips from one punctuation mark to the next.
PUNCTUATION = re.compile(rb"[!-&(-/:-@\[-`{-~](?<=[0-9A-Za-z].)[!-&(-/:-@\[-`{-~]*(?=\s|\Z)", re.S)


class WordIds(dict):
    """Token ids, as little-endian bytes, of each word and of the punctuation behind it.

    The tokenizer never joins text across white space, nor a letter or digit with punctuation
    behind it, so a document's ids are those of its pieces in a row.
    """

    def __init__(self, path: str, common: dict[bytes, bytes]):
        from tokenizers import Tokenizer

        super().__init__(common)
        self.tokenizer, self.common, self.missed = Tokenizer.from_file(path), common, set()

    def __missing__(self, piece: bytes) -> bytes:
        self.missed.add(piece)
        return b""

    def learn(self, pieces) -> None:
        found = self.tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)
        self.update((p, struct.pack(f"<{len(e)}I", *e.ids)) for p, e in zip(pieces, found, strict=True))

    def encode(self, text: bytes) -> np.ndarray:
        pieces = split_pieces(text)
        ids = b"".join(map(self.__getitem__, pieces))
        if self.missed:
            self.learn(self.missed)
            self.missed.clear()
            ids = b"".join(map(self.__getitem__, pieces))
        if len(self) > MEMO_SIZE + len(self.common):
            self.clear()
            self.update(self.common)
        return np.frombuffer(ids, "<u4")


def split_pieces(text: bytes) -> list[bytes]:
    return PUNCTUATION.sub(rb" \g<0>", text).split()


def common_words(docs: DataFrame, tokenizer_path: str) -> dict[bytes, bytes]:
    """Ids of the most frequent words of a sample of documents."""
    sample = docs.sample(fraction=min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count())), seed=1)

    def count(batches):
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(split_pieces(text.as_py()))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    def encode(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = WordIds(tokenizer_path, {})
        for batch in batches:
            words = batch["word"].to_pylist()
            known.learn(words)
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array([known[w] for w in words], pa.binary())], ["word", "ids"])

    counted = sample.select(utf8("text").alias("text")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # Words that a task meets once or twice are no gain.
    top = counted.where(F.col("n") > 2).orderBy(F.desc("n"), "word").limit(COMMON_WORDS).repartition(32).mapInArrow(encode, "word binary, ids binary")
    return {bytes(r["word"]): bytes(r["ids"]) for r in top.collect()}


def tokenize(docs: DataFrame, tokenizer_path: str, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Token ids of each document and the tokens of its source before it in the same task."""
    spark = docs.sparkSession
    common = spark.sparkContext.broadcast(common_words(docs, tokenizer_path))

    def encode(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known, task, before = WordIds(tokenizer_path, common.value), TaskContext.get().partitionId(), {}
        for batch in batches:
            sources, ids, starts = batch["source"].to_pylist(), [], []
            for source, text in zip(sources, batch["text"].to_pylist(), strict=True):
                ids.append(np.append(known.encode(text), np.uint32(end)).astype("<u4"))
                starts.append(before.get(source, 0))
                before[source] = starts[-1] + len(ids[-1])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["source"], pa.array([task] * len(ids), pa.int32()), pa.array(starts, pa.int64()),
                pa.array([len(i) for i in ids], pa.int64()), pa.array([_narrow(i) for i in ids], pa.binary()),
            ], ["doc_id", "source", "task", "before", "n_tokens", "ids"])

    source = F.col("source").cast("string") if "source" in docs.columns else F.lit(None).cast("string")
    folder = f"{new_run_folder(spark, 'tokens')}/tokens"
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), source.alias("source"), utf8("text").alias("text")).mapInArrow(
        encode, "doc_id long, source string, task int, before long, n_tokens long, ids binary"
    ).write.option("compression", "zstd").parquet(folder)
    return spark.read.parquet(folder)


def _narrow(ids: np.ndarray) -> bytes:
    """Two bytes an id where all fit, after a leading width byte."""
    return b"\x02" + ids.astype("<u2").tobytes() if ids.max() < 65536 else b"\x04" + ids.tobytes()


def _widen(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, f"<u{stored[0]}", offset=1).astype("<u4")


@dataclass
class Phase:
    """Consecutive windows that serve the same queues with the same shares."""

    first_window: int
    size: int
    served: dict[int, int]
    edges: dict[int, tuple[int, int]]
    total: int
    windows: int = 0

    def _edge(self, weight: int, windows: int) -> int:
        return self.size * windows * weight // self.total

    def taken(self, queue: int, windows: int) -> int:
        """Tokens of a queue in the first ``windows`` windows of this phase."""
        low, high = self.edges[queue]
        return self._edge(high, windows) - self._edge(low, windows)

    def place(self, queue: int, token: int) -> tuple[int, int, int]:
        """Window and offset of a queue's token, and how many of its tokens follow on there, itself included."""
        low, high = self.edges[queue]
        token -= self.served[queue]
        window = max(0, token * self.total // (self.size * (high - low)) - 1)
        while self.taken(queue, window + 1) <= token:
            window += 1
        start = self._edge(low, window + 1) - self._edge(low, window)
        return self.first_window + window, start + token - self.taken(queue, window), self.taken(queue, window + 1) - token


@dataclass
class MixturePlan:
    """Where each token of each queue goes."""

    size: int
    phases: list[Phase] = field(default_factory=list)
    windows: int = 0
    served: dict[int, int] = field(default_factory=dict)
    tail: dict[int, int] = field(default_factory=dict)

    @classmethod
    def of(cls, totals: dict[int, int], weights: dict[int, int], size: int = WINDOW_TOKENS) -> MixturePlan:
        """Phases until no queue fills its share of a window; what is left then fills windows queue by queue.

        A queue waits while its share of a window is less than one token.
        """
        plan = cls(size, served=dict.fromkeys(totals, 0))
        waiting = sorted(s for s, n in totals.items() if n)
        while waiting:
            active = waiting
            while True:
                total = sum(weights[s] for s in active)
                enough = [s for s in active if size * weights[s] >= total]
                if len(enough) == len(active):
                    break
                active = enough
            edges, running = {}, 0
            for s in active:
                edges[s] = (running, running + weights[s])
                running += weights[s]
            left = {s: totals[s] - plan.served[s] for s in active}
            # Rounding hands a queue at most one token more than its share.
            phase = Phase(plan.windows, size, dict(plan.served), edges, total,
                          min((left[s] - 1) * total // (size * weights[s]) for s in active))
            if phase.windows:
                plan.phases.append(phase)
                plan.windows += phase.windows
                for s in active:
                    plan.served[s] += phase.taken(s, phase.windows)
            else:
                waiting = [s for s in waiting if s not in left or (left[s] - 1) * total >= size * weights[s]]
        at = 0
        for s in sorted(totals):
            plan.tail[s] = at
            at += totals[s] - plan.served[s]
        return plan

    def pieces(self, queue: int, first: int, length: int):
        """(start, length, window, offset) of the pieces of a queue's tokens from ``first`` on."""
        start = 0
        for phase in self.phases:
            end = phase.served.get(queue, 0) + (phase.taken(queue, phase.windows) if queue in phase.edges else 0)
            while start < length and first + start < end:
                window, offset, room = phase.place(queue, first + start)
                taken = min(room, length - start)
                yield start, taken, window, offset
                start += taken
        while start < length:
            at = self.tail[queue] + first + start - self.served[queue]
            taken = min(self.size - at % self.size, length - start)
            yield start, taken, self.windows + at // self.size, at % self.size
            start += taken


PIECE_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def in_queues(rows: DataFrame, sources: DataFrame, size: int) -> DataFrame:
    """``rows`` (alias ``s``) with the ``queue`` of their source.

    ``sources`` has one ``weight`` per source.  Those worth a token of a window have queues of their own, of
    which there are at most ``size``; the others share some by hash.
    """
    total = sources.agg(F.sum("weight")).first()[0] or 0
    large = sources.where(F.col("weight") * size >= total).select("source", "weight").orderBy("source").collect()
    rest = total - sum(r["weight"] for r in large)
    shared = max(1, rest * size // (SHARED_TOKENS * max(total, 1)))
    own = rows.sparkSession.createDataFrame([(r["source"], i) for i, r in enumerate(large)], "source string, queue int").alias("o")
    pool = F.pmod(F.xxhash64("s.source"), F.lit(shared)).cast("int") + len(large)
    return rows.join(F.broadcast(own), F.col("s.source").eqNullSafe(F.col("o.source")), "left").select(
        "s.*", F.coalesce("o.queue", pool).alias("queue"))


def pack(tokenized: DataFrame, weights: dict[str | None, int] | None = None, size: int = WINDOW_TOKENS) -> DataFrame:
    """Pieces of all documents, placed so that every window holds the sources in the given proportions.

    ``weights`` are positive whole numbers per source, by default the sources' token
    totals, which keeps the corpus's own mixture until the end.  ``ids`` of a piece are
    little-endian 32-bit numbers.
    """
    spark = tokenized.sparkSession
    sums = tokenized.groupBy("task", "source").agg(F.sum("n_tokens").alias("n"))
    folder = new_run_folder(spark, "queues")
    sums.groupBy("source").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")
    if weights:
        given = spark.createDataFrame(list(weights.items()), "source string, weight long").alias("w")
        sources = sources.alias("s").join(given, F.col("s.source").eqNullSafe(F.col("w.source"))).select("s.*", "weight")
    else:
        sources = sources.withColumn("weight", F.col("n"))
    before = Window.partitionBy("queue").orderBy("task", "source").rowsBetween(Window.unboundedPreceding, -1)
    in_queues(sums.alias("s"), sources, size).select(
        "task", "source", "queue", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")).write.parquet(f"{folder}/queues")
    queues = spark.read.parquet(f"{folder}/queues")
    # There are fewer queues than tokens in a window.
    totals = dict(queues.groupBy("queue").agg(F.sum("n")).collect())
    shares = dict(in_queues(sources.alias("s"), sources, size).groupBy("queue").agg(F.sum("weight")).collect())
    plan = MixturePlan.of(totals, shares, size)

    def cut(batches):
        for batch in batches:
            columns = {name: [] for name in _PIECE_ARROW.names}
            for row in batch.to_pylist():
                ids = _widen(row["ids"])
                for start, length, window, offset in plan.pieces(row["queue"], row["first"], row["n_tokens"]):
                    values = (row["doc_id"], row["source"], start, length, row["n_tokens"], window, offset,
                              ids[start:start + length].tobytes())
                    for column, value in zip(columns.values(), values, strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_pydict(columns, schema=_PIECE_ARROW)

    t, q = tokenized.alias("t"), queues.alias("q")
    placed = t.join(q, F.col("t.task").eqNullSafe(F.col("q.task")) & F.col("t.source").eqNullSafe(F.col("q.source")))
    return placed.select(
        "t.doc_id", "t.source", "q.queue", (F.col("t.before") + F.col("q.earlier")).alias("first"), "t.n_tokens", "t.ids"
    ).mapInArrow(cut, PIECE_SCHEMA)


_PIECE_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("source", pa.string()), ("start", pa.int64()), ("length", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
])


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place and a checksum of its ids."""
    pieces = pack(tokenize(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file()))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
