"""Toxic passages as maximum-scoring segments of token log-odds.

Learning: every word, and every word beginning of ``STEM_BYTES`` bytes, gets the
log-odds of toxic against clean training text under a uniform Dirichlet prior.
Terms whose log-odds stand out (z-score of at least ``MIN_Z``) form the lexicon.

Scoring: a document is a row of token scores, positive for lexicon terms and
slightly negative otherwise.  One linear scan finds all maximal segments, the
toxic passages.  The best segment of a clean text of n tokens follows an
extreme-value distribution, so ``decay * best - log(n)`` compares documents of any
length.  A logistic curve fitted on the training labels turns it into a
probability.

The lexicon is broadcast.  A lexicon word holds at least the share ``MIN_SHARE`` of the
toxic tokens, and a beginning the same share, so there are at most 2 / ``MIN_SHARE`` terms.

At most about ``TRAINING_LABELS`` labelled documents, chosen by a hash of their ids, are learnt from.  Their ids and labels
are small enough to broadcast, so texts are never shuffled, whatever the size of the corpus.

Null and empty texts have no segments and get the probability of a text without
evidence.  A document with several label rows counts as toxic if any says so; label
rows without an id or a toxic value are ignored.  Without training labels of both
kinds every score is the share of toxic labels, 0 if there are none.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm.text import fold, utf8, words

STEM_BYTES = 4
MIN_Z = 3.5
MIN_SHARE = 1e-6
GAP = -0.25
SIGNIFICANCE = 0.01
THRESHOLD = 0.3
MEMO_SIZE = 500_000
TRAINING_LABELS = 200_000


def _count_terms(batches):
    """Occurrences in toxic and clean texts of each word and word beginning of a task's documents."""
    counts = (Counter(), Counter())

    def rows():
        terms = list(counts[0].keys() | counts[1].keys())
        stems = (Counter(), Counter())
        for label in (0, 1):
            for term, n in counts[label].items():
                stems[label][term[:STEM_BYTES]] += n
        prefixes = list(stems[0].keys() | stems[1].keys())
        yield pa.RecordBatch.from_arrays([
            pa.array([False] * len(terms) + [True] * len(prefixes)),
            pa.array(terms + prefixes, pa.binary()),
            pa.array([counts[1][t] for t in terms] + [stems[1][t] for t in prefixes], pa.int64()),
            pa.array([counts[0][t] for t in terms] + [stems[0][t] for t in prefixes], pa.int64()),
        ], ["is_stem", "term", "toxic", "clean"])
        counts[0].clear()
        counts[1].clear()

    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            counts[label].update(words(text))
        if len(counts[0]) + len(counts[1]) > MEMO_SIZE:
            yield from rows()
    yield from rows()


def learn_lexicon(labelled: DataFrame) -> tuple[dict[tuple[bool, bytes], float], float]:
    """Log-odds of the terms that mark toxic text, and the decay of the extreme-value tail.

    ``labelled`` holds text as bytes and toxic as 0 or 1.
    """
    terms = labelled.select("text", "toxic").mapInArrow(
        _count_terms, "is_stem boolean, term binary, toxic long, clean long"
    ).groupBy("is_stem", "term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).checkpoint()
    total = terms.where(~F.col("is_stem")).agg(F.sum("toxic"), F.sum("clean")).first()
    n_toxic, n_clean = total[0] or 0, total[1] or 0
    if not n_toxic or not n_clean:
        return {}, 1.0
    t, c = F.col("toxic") + 1.0, F.col("clean") + 1.0
    log_odds = F.log(t / (n_toxic + 2.0 - t)) - F.log(c / (n_clean + 2.0 - c))
    rows = (
        terms.withColumn("log_odds", log_odds)
        .where((F.col("log_odds") / F.sqrt(1 / t + 1 / c) >= MIN_Z) & (F.col("toxic") >= MIN_SHARE * n_toxic))
        .collect()
    )
    lexicon = {(r["is_stem"], bytes(r["term"])): r["log_odds"] for r in rows}
    share = {k: r["clean"] / n_clean for k, r in zip(lexicon, rows, strict=True)}
    return lexicon, _tail_decay([(lexicon[k], share[k]) for k in lexicon if not k[0]])


def _tail_decay(scores: list[tuple[float, float]]) -> float:
    """The positive root of E[exp(decay * score)] = 1 over clean tokens."""
    rest = max(0.0, 1 - sum(p for _, p in scores))
    low, high = 1e-3, 50.0
    for _ in range(60):
        decay = (low + high) / 2
        mean = rest * math.exp(decay * GAP) + sum(p * math.exp(min(600, decay * s)) for s, p in scores)
        low, high = (decay, high) if mean < 1 else (low, decay)
    return min(low, 2.0)


class TokenScores(dict):
    """Score of a word: its own, else that of its beginning, else none."""

    def __init__(self, lexicon: dict[tuple[bool, bytes], float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: bytes) -> float | None:
        if len(self) > MEMO_SIZE:
            self.clear()
        self[word] = score = self.lexicon.get((False, word), self.lexicon.get((True, word[:STEM_BYTES])))
        return score


def maximal_segments(hits: list[tuple[int, float]], gap: float = GAP) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first, last, score) of a token row.

    ``hits`` are the tokens with positive scores in order; every other token scores
    ``gap``.  Each candidate remembers the running sum before and after it; a new one
    merges with the nearest candidate that starts lower, if that one also ends lower.
    """
    stack: list[list[float]] = []  # first, last, sum before, sum after
    running, previous = 0.0, -1
    for place, score in hits:
        running += gap * (place - previous - 1)
        item = [place, place, running, running + score]
        running, previous = running + score, place
        while True:
            at = len(stack) - 1
            while at >= 0 and stack[at][2] >= item[2]:
                at -= 1
            if at < 0 or stack[at][3] >= item[3]:
                stack.append(item)
                break
            item = [stack[at][0], item[1], stack[at][2], item[3]]
            del stack[at:]
    return [(int(a), int(b), after - before) for a, b, before, after in stack]


_SCAN_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("evidence", pa.float64()),
    ("passages", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))),
])


def toxic_passages(docs: DataFrame, lexicon: dict, decay: float) -> DataFrame:
    """Per document its length, its normalised best segment and all significant segments."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def scan(batches):
        scores = TokenScores(shared.value)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                document = words(text)
                hits = [(i, s) for i, s in enumerate(map(scores.__getitem__, document)) if s is not None]
                segments = maximal_segments(hits)
                size = math.log(max(1, len(document)))
                out.append({
                    "doc_id": doc_id, "n_words": len(document),
                    "evidence": decay * max((s for _, _, s in segments), default=0.0) - size,
                    "passages": [{"first": a, "last": b, "score": s} for a, b, s in segments
                                 if decay * s - size >= -math.log(SIGNIFICANCE)],
                })
            yield pa.RecordBatch.from_pylist(out, schema=_SCAN_ARROW)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text")).mapInArrow(
        scan, "doc_id long, n_words long, evidence double, passages array<struct<first: long, last: long, score: double>>")


def fit_curve(bins: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Offset and slope of a logistic curve through (value, rows, positive rows), by Newton steps."""
    x, n, y = (np.array(v, float) for v in zip(*bins, strict=True))
    rate = min(max(y.sum() / n.sum(), 1e-6), 1 - 1e-6)
    weights = np.array([math.log(rate / (1 - rate)), 0.0])
    design = np.stack([np.ones_like(x), x])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(weights @ design, -30, 30)))
        slope = design @ (y - n * p) - 1e-2 * weights
        weights = weights + np.clip(
            np.linalg.solve((design * (n * p * (1 - p))) @ design.T + 1e-2 * np.eye(2), slope), -2, 2)
    return float(weights[0]), float(weights[1])


def _bounded(known: DataFrame, rows: int) -> DataFrame:
    """Marked for broadcast: all rows of ``known``, or about ``rows`` of them if there are more."""
    share = min(1.0, rows / max(1, known.count()))
    return F.broadcast(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000)))


def score_toxicity(docs: DataFrame, labels: DataFrame, holdout_parts: int = 4, holdout: int = 2) -> DataFrame:
    """Probability that each document is toxic, with its significant passages.

    Only labels of documents outside the held-out fold are learnt from.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .where(fold("doc_id", holdout_parts) != holdout)
        .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max((F.col("toxic") > 0).cast("int")).alias("toxic"))
    )
    known = _bounded(known, TRAINING_LABELS)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    lexicon, decay = learn_lexicon(texts.join(known, "doc_id"))
    scanned = toxic_passages(docs, lexicon, decay).checkpoint()
    bins = (
        scanned.join(known, "doc_id").groupBy(F.round("evidence", 1).alias("evidence"))
        .agg(F.count("toxic").alias("n"), F.sum("toxic").alias("y")).collect()
    )
    offset, slope = 0.0, 0.0
    positive, rows = sum(b["y"] for b in bins), sum(b["n"] for b in bins)
    if 0 < positive < rows:
        offset, slope = fit_curve([(b["evidence"], b["n"], b["y"]) for b in bins])
        score = 1 / (1 + F.exp(-(F.lit(offset) + F.lit(slope) * F.col("evidence"))))
    else:
        score = F.lit(positive / rows if rows else 0.0)
    return scanned.select(
        "doc_id", (fold("doc_id", holdout_parts) == holdout).alias("held_out"), score.alias("score"), "passages")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity probability of every document and whether it passes the threshold."""
    scored = score_toxicity(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Documents whose toxicity probability stays below the threshold, all columns kept.

    Rows that share an id are judged by their highest probability; rows without an id stay.
    """
    toxic = score_toxicity(docs, labels).where(F.col("score") >= threshold).select("doc_id").distinct()
    return docs.join(toxic, docs["doc_id"].cast("long") == toxic["doc_id"], "left_anti")
