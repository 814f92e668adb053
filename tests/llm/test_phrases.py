"""Phrase mining on small made-up rows against a plain count."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fxloom.llm import phrases

# ``a``, ``n``, ``hash`` and ``word`` clash with names that the operator uses itself.
DOCUMENTS = "doc_id long, lang string, text string, a int, n string, hash int, word string"


def plain(rows, top):
    """Every step of the definition, one after the other."""
    found, n = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for k in (1, 2, 3):
                found[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, f in found.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        absorbed = {q for p, a in common.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        scored = []
        for p, a in common.items():
            if p not in absorbed:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n[lang], -score


@pytest.mark.parametrize(("trie_phrases", "piece"), [(phrases.TRIE_PHRASES, phrases.SLICE), (40, 300)])
def test_phrases_match_plain_count(spark, monkeypatch, trie_phrases, piece):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", trie_phrases)
    monkeypatch.setattr(phrases, "SLICE", piece)
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(25)] + ["Été", "ÉTÉ", "THE", "the", " ", "\x00", "日本", "a-b"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", ": "]
    text = lambda n: "".join(w + rng.choice(ends) for w in rng.choices(vocabulary, weights, k=n))
    rows = [(i, rng.choice(["en", "de", None, ""]), text(rng.randint(0, 80))) for i in range(200)]
    rows += [rows[3], rows[3], (None, "en", None), (900, "en", ""), (901, "en", "...,,"), (902, "fr", "no phrase here")]
    rows += [(903, "en", text(20_000) + "x" * 5_000 + " tail"), (904, "la", "again " * 12)]
    frame = spark.createDataFrame([(*r, 1, "n", 2, "w") for r in rows], DOCUMENTS)
    for top in (2000, 7):
        got = phrases.collocations(frame, top=top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()
        assert sorted(map(tuple, got)) == sorted(plain(rows, top))


def test_no_documents_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_trie_holds_its_phrases_and_no_others():
    rng = np.random.default_rng(3)
    words = rng.integers(1, 1 << 63, 3000, np.uint64)
    rows = np.stack([rng.choice(words[:40], 5000), rng.choice(words, 5000), rng.choice(np.append(words[:50], 0), 5000)], axis=1)
    trie = phrases.Trie.of(rows)
    known = {tuple(w for w in part if w) for row in rows.tolist() for part in (row, row[1:], row[2:])}
    known |= {p[:k] for p in known for k in range(1, 3)}
    tried = np.concatenate([rows, np.stack([rng.choice(words, 5000) for _ in range(3)], axis=1)])
    states = np.zeros(len(tried), np.int64)
    for k in range(3):
        states = trie.advance(states, trie.numbers(tried[:, k]))
        expected = [all(row[:k + 1]) and tuple(row[:k + 1]) in known for row in tried.tolist()]
        assert (states >= 0).tolist() == expected
