"""Source mixing and fill-in-the-middle on small made-up rows against plain versions."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from fxloom.llm import infilling, mixing

# ``hash``, ``weight``, ``text_`` and ``draw0`` clash with names that the operators use themselves.
DOCUMENTS = "doc_id long, text string, source string, hash int, weight string, draw0 int"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, source, 1, "w", 2) for i, text, source in rows], DOCUMENTS)


def plain_targets(sizes, weights, budget, most):
    """Shares by weight; what a source can't take is shared again."""
    target, left, open_sources = dict.fromkeys(sizes, 0.0), budget, set(sizes)
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if left * weights[s] / total >= most * sizes[s]}
        if not over:
            return target | {s: left * weights[s] / total for s in open_sources}
        for s in over:
            target[s] = float(most * sizes[s])
            left -= most * sizes[s]
        open_sources -= over
    return target


def test_mixture_meets_targets(spark, tmp_path):
    rng = random.Random(4)
    names = ["b", "a", "é", "Z", None, "one", "", "none"]
    rows = [(i, " ".join("x" * rng.randint(1, 5) for _ in range(rng.randint(0, 60))), names[min(i % 17, 4)]) for i in range(1500)]
    rows += [(5000, "a\tb\x0bc d \n", "one"), (5001, "word " * 20_000, ""), (5002, None, "none"), (5002, None, "none"), (None, "x y", None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = mixing.source_mixture(spark, str(tmp_path)).collect()
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    source_of = {i: s for i, _, s in rows}
    assert sorted((str(r["doc_id"]), r["size"]) for r in got) == sorted(
        (str(i), len((t or "").replace(" ", "_").split())) for i, t, _ in rows)
    for r in got:
        s = source_of[r["doc_id"]]
        sizes[s] += r["size"]
        taken[s] += r["taken"]
        largest[s] = max(largest[s], r["size"])
        assert r["taken"] <= 2 * r["size"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = plain_targets(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), 2)
    for r in got:
        s = source_of[r["doc_id"]]
        assert r["source_size"] == sizes[s] and r["target"] == pytest.approx(want[s])
        assert abs(taken[s] - want[s]) <= largest[s] / 2 + 1e-6
    again = mixing.source_mixture(spark, str(tmp_path)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_growing_mixtures_nest(spark):
    docs = documents(spark, [(i, None, f"s{i % 3}") for i in range(600)]).withColumn("size", (mixing.F.col("doc_id") % 7))
    weights = spark.createDataFrame([("s0", 1), ("s1", 2)], "source string, weight int")
    taken = []
    for share in (0.2, 0.5, 0.9, 1.4):
        rows = mixing.mix(docs, weights, share, 3).collect()
        assert {r["source"] for r in rows if r["copies"] and r["size"]} == {"s0", "s1"}
        taken.append({r["doc_id"]: r["copies"] for r in rows})
    assert all(a[i] <= b[i] for a, b in zip(taken, taken[1:], strict=False) for i in a)
    assert sum(taken[-1].values()) > sum(taken[0].values())


def test_empty_mixture(spark):
    docs = documents(spark, []).withColumn("size", mixing.F.lit(1))
    assert mixing.mix(docs, mixing.cyclic_weights(docs, (3, 1, 2))).count() == 0


TEXTS = ["", "a", "plain words\nof two lines", "été à la mer\n\n", "日本語 and 😀 emoji", "has <S> inside", "x" * 65_535, "y" * 65_536,
         "é" * 70_000 + "ascii " * 30_000, "line\n" * 30_000 + "\n" * 70_000, "".join(random.Random(5).choices("aé日😀\n", k=150_000))]


@pytest.mark.parametrize("unit", ["character", "line"])
def test_boundaries_match_plain_lists(unit):
    kinds = set()
    for text in TEXTS:
        parts = list(text) if unit == "character" else text.splitlines(keepends=True)
        offsets = [0]
        for part in parts:
            offsets.append(offsets[-1] + len(part.encode()))
        found = infilling.BoundarySet(text.encode(), unit)
        kinds |= {c.kind for c in found.containers}
        assert len(found) == len(offsets)
        ranks = [0, len(offsets) - 1, *random.Random(6).choices(range(len(offsets)), k=200)]
        assert found.select(*ranks) == [offsets[k] for k in ranks]
    assert kinds == {"array", "bitmap", "run"}


def test_infilling_matches_plain_cuts(spark, tmp_path):
    rows = [(i, TEXTS[i % len(TEXTS)], None) for i in range(110)] + [(3, TEXTS[3], None), (None, "no id", "s"), (200, None, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want, forms = [], set()
    for i, text, _ in rows:
        text = text or ""
        h = [int(sha(f"1:{'' if i is None else i}")[8 * k:8 * k + 8], 16) for k in range(4)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        if not text or "<S>" in text or h[2] % 100 >= 90:
            row = ("plain", None, None, sha(text))
        elif h[3] % 100 < 20:
            row = ("spm", a, b - a, sha(f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"))
        else:
            row = ("psm", a, b - a, sha(f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"))
        forms.add(row[0])
        want.append((i, len(text), *row, sha(text)))
    got = infilling.infilled_documents(spark, str(tmp_path)).collect()
    assert forms == {"plain", "psm", "spm"}
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert infilling.restore(infilling.infill(documents(spark, []))).count() == 0
