"""Corpus operators on small made-up rows against plain brute-force versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from fxloom.llm import contamination, licences, lines, packing, pages, passages, shingles, toxicity

# ``digest``, ``key``, ``site`` and ``copies`` clash with names that the operators use themselves.
DOCUMENTS = "doc_id long, text string, source string, n_chars long, digest string, key int, site string, copies int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def documents(spark, texts, sources=None):
    rows = [(i, t, (sources or {}).get(i, f"s{(i or 0) % 3}"), len(t or ""), "d", 1, "x", 2) for i, t in texts]
    return spark.createDataFrame(rows, DOCUMENTS)


def stored(spark, folder, texts, **tables):
    """A folder with the documents and further tables."""
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def result(frame, *columns):
    return Counter(tuple(r) for r in frame.select(*columns).collect())


def test_lines_match_plain_count_of_sites(spark):
    texts = [(i, f"on all sites\nown words {i}\n\n  on nine sites " if i < 9 else f"own words {i}\non all sites") for i in range(14)]
    texts += [(3, texts[3][1]), (None, None), (50, ""), (51, "on all sites"), (None, "on all sites\nno id")]
    sources = {i: f"site{i}" for i in range(14)} | {50: None, 51: None, None: None}
    got = lines.remove_boilerplate(documents(spark, texts, sources))
    sites, first = defaultdict(set), {}
    for i, text in texts:
        for line in (text or "").split("\n"):
            place = (i is not None, i or 0, hashlib.md5((text or "").encode()).digest())
            sites[line.strip(" ")].add(sources[i])
            first[line.strip(" ")] = min(first.get(line.strip(" "), place), place)
    want = Counter()
    for i, text in texts:
        place = (i is not None, i or 0, hashlib.md5((text or "").encode()).digest())
        want[i, None if text is None else "\n".join(
            x for x in text.split("\n")
            if not x.strip(" ") or len(sites[x.strip(" ")]) < lines.MIN_SITES or first[x.strip(" ")] == place)] += 1
    assert result(got, "doc_id", "text") == want
    assert any("on all sites" not in (t or "on all sites") for _, t in want)
    assert lines.remove_boilerplate(documents(spark, [])).count() == 0


def test_passages_mostly_on_one_site_are_removed(spark):
    texts = [(i, f"own words {i}\nrepeated passage" + "\non four sites" * (i < 4)) for i in range(20)]
    sources = {i: f"site{min(i, 5)}" for i in range(20)}
    got = {r["doc_id"]: r["text"] for r in lines.remove_boilerplate(documents(spark, texts, sources)).collect()}
    assert got == {i: text if i == 0 else text.replace("\nrepeated passage", "") for i, text in texts}


def test_merge_of_front_coded_runs_sorts():
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 12))) for _ in range(7)]
    coded = [passages.front_code(run) for run in runs]
    assert [passages.decode(*c) for c in coded] == runs
    merged = list(passages.merge_runs([(shared, run) for (shared, _), run in zip(coded, runs, strict=True)]))
    order = [runs[r][i] for r, i, _ in merged]
    assert order == sorted(x for run in runs for x in run)
    assert [n for _, _, n in merged][1:] == [passages.common(a, b) for a, b in zip(order, order[1:], strict=False)]


def test_surroundings_of_a_frequent_leader_hold_all_strings_it_leads():
    text = np.random.default_rng(3).bytes(2_000)
    led, hashes = passages.window_leaders(text)
    batch = pa.RecordBatch.from_pydict({"digest": [b"a", b"b"], "text": [text, b"." + text]})
    rows = [r for out in passages._hot_places([batch], np.unique(hashes[led])) for r in out.to_pylist()]
    for digest, whole in ((b"a", text), (b"b", b"." + text)):
        own = [r for r in rows if r["digest"] == digest]
        assert all(whole[r["start"]:].startswith(r["around"]) for r in own)
        assert sum(len(r["around"]) - passages.LENGTH + 1 for r in own) == len(whole) - passages.LENGTH + 1
    # Inside the shared part both texts have the same surroundings, which are compared once.
    assert len({r["around"] for r in rows}) < len(rows)


@pytest.mark.parametrize("hot_places", [passages.HOT_PLACES, 4, 1])
def test_repeated_passages_match_brute_force(spark, tmp_path, monkeypatch, hot_places):
    monkeypatch.setattr(passages, "HOT_PLACES", hot_places)
    rng = random.Random(2)
    blocks = ["".join(rng.choices("abcdé \n", k=rng.randint(150, 700))) for _ in range(12)]
    texts = [(i, "".join(rng.choices(blocks, k=rng.randint(0, 5))) + "".join(rng.choices("xyz", k=rng.randint(0, 500))))
             for i in range(40)]
    texts += [(60, None), (61, ""), (62, "a" * 399), (63, "a" * 3000), (64, texts[5][1]), (65, texts[5][1])]
    starts = Counter(t.encode()[p:p + 400] for _, t in texts if t for p in range(len(t.encode()) - 399))
    want = Counter()
    for i, text in texts:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for p in range(len(raw) - 399):
            if starts[raw[p:p + 400]] > 1:
                gone[p:p + 400] = [True] * 400
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        want[i, len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest()] += 1
    got = passages.repeated_passages(spark, stored(spark, tmp_path, texts))
    assert result(got, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == want


def test_contamination_matches_brute_force(spark, tmp_path):
    rng = random.Random(3)
    draw = lambda n: " ".join(rng.choices(["Red", "blue", "grün", "7", "up"], k=n))
    items = [(f"i{k}", draw(rng.randint(11, 30))) for k in range(12)] + [("short", "rare word"), ("none", None), ("empty", "!")]
    items += [items[0]]
    texts = [(i, draw(20) + ", " + rng.choice(items[:12])[1] + ". " + draw(9)) for i in range(30)]
    texts += [(40, None), (41, ""), (42, "a RARE\tword"), (42, "a RARE\tword"), (43, draw(4000))]
    windows = defaultdict(set)
    for item, text in items:
        w = WORD.findall(lower(text))
        for p in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[p:p + 10])].add(item)
    want = Counter()
    for i, text in texts:
        w, hit, found = WORD.findall(lower(text)), set(), set()
        for size in (2, 10):
            for p in range(len(w) - size + 1):
                if tuple(w[p:p + size]) in windows:
                    hit.update(range(p, p + size))
                    found |= windows[tuple(w[p:p + size])]
        want[i, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)] += 1
    root = stored(spark, tmp_path, texts, benchmark=(items, "item_id string, text string"))
    got = contamination.benchmark_contamination(spark, root)
    assert result(got, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_leaks_are_cut_and_clean_documents_stay(spark):
    passage = "one two three four five six seven eight nine ten"
    own = " ".join(f"own{i}" for i in range(30))
    docs = documents(spark, [(1, f"{own} {passage.upper()} end."), (2, passage), (3, own), (4, None), (5, "")])
    items = spark.createDataFrame([("a", passage)], "item_id string, text string")
    got = {r["doc_id"]: r["text"] for r in contamination.remove_leaks(docs, items).collect()}
    assert got == {1: f"{own}  end.", 3: own, 4: None, 5: ""}


def test_large_benchmarks_are_searched_in_slices(spark, monkeypatch):
    rng = random.Random(8)
    draw = lambda n: " ".join(rng.choices(["red", "blue", "green", "up", "7"], k=n))
    items = [(f"i{k}", draw(rng.randint(3, 90))) for k in range(25)] + [(None, draw(15)), ("empty", None)]
    texts = [(i, f"{draw(25)} {items[i % 25][1]} own {items[(i + 9) % 26][1]} {' own' * 60}") for i in range(40)]
    texts += [(3, texts[3][1]), (None, texts[4][1]), (50, None), (51, items[0][1]), (52, "own words")]
    docs, benchmark = documents(spark, texts), spark.createDataFrame(items, "item_id string, text string")

    def both():
        leaks = contamination.find_leaks(docs, benchmark).collect()
        return Counter(map(str, leaks)), Counter(map(str, contamination.remove_leaks(docs, benchmark).collect()))

    whole = both()
    monkeypatch.setattr(contamination, "SLICE_WORDS", 40)
    assert len(list(contamination.item_slices(benchmark, 10, 40))) > 20
    assert both() == whole


def test_shingle_groups_match_brute_force(spark, tmp_path):
    rng = random.Random(4)
    texts = []
    for family in range(12):
        base = [rng.choice("abcdefghij") + str(rng.randint(0, 60)) for _ in range(rng.randint(20, 120))]
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.random())
            texts.append((len(texts), " ".join(copy)))
    texts += [(200, None), (201, ""), (202, " \n"), (203, "Two words"), (204, "two  WORDS"), (205, "two"), (3, texts[3][1])]
    sets = {}
    for i, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(w[p:p + 5]) for p in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                same = len(sets[a] & sets[b])
                if same and 100 * same >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = shingles.document_groups(spark, stored(spark, tmp_path, texts))
    assert result(got, "doc_id", "n_shingles", "component_id") == Counter((i, len(sets[i]), group[i]) for i, _ in texts)
    kept = shingles.keep_one_per_group(documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


def test_maximal_segments_match_recursive_definition():
    rng = random.Random(5)

    def best(scores, start):
        spans = [(sum(scores[a:b]), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        top = max(spans, default=(0, 0, 0))
        if top[0] <= 0:
            return []
        _, a, b = top
        return [*best(scores[:a], start), (start + a, start + b - 1), *best(scores[b:], start + b)]

    for _ in range(60):
        scores = [rng.uniform(0.1, 1) if rng.random() < 0.3 else toxicity.GAP for _ in range(25)]
        hits = [(i, s) for i, s in enumerate(scores) if s > 0]
        assert [(a, b) for a, b, _ in toxicity.maximal_segments(hits)] == best(scores, 0)


def test_toxicity_separates_held_out_documents(spark, tmp_path):
    # Made-up insults stand for toxic words.
    rng = random.Random(6)
    calm = [f"calm{i}" for i in range(300)]
    texts, labels = [], []
    for i in range(600):
        toxic = i % 5 == 0
        w = rng.choices(calm, k=rng.randint(20, 200))
        if toxic:
            at = rng.randrange(len(w))
            w[at:at] = rng.choices(["grobnik", "flarg", "zwottel"], k=6)
        texts.append((i, " ".join(w)))
        labels.append((i, int(toxic)))
    labels += [(None, 1), (5, None), (9999, 1)]
    texts += [(1000, None), (1001, "")]
    got = toxicity.document_toxicity(spark, stored(spark, tmp_path, texts, labels=(labels, "doc_id long, toxic int"))).collect()
    assert len(got) == len(texts)
    assert all(r["held_out"] == (crc32(str(r["doc_id"]).encode()) % 4 == 2) and 0 <= r["score"] <= 1 for r in got)
    wrong = [r["doc_id"] for r in got if r["held_out"] and r["predicted"] != (r["doc_id"] < 600 and r["doc_id"] % 5 == 0)]
    assert not wrong
    nothing = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(documents(spark, texts), nothing).count() == len(texts)


def test_licence_places_and_templates(spark, tmp_path):
    wording = re.sub("<<begin.*?>>|<<end.*?>>", "", re.sub("<<var.*?>>", " this thing ", licences.TEMPLATES["mit"][0].replace(licences.COPYRIGHT, "")))
    texts = [(1, "x " + wording + " y"), (2, wording.replace("without restriction", "with restriction")),
             (3, "The MIT-License, an apache license; MIT license"), (4, None), (5, ""), (6, "mit licenses")]
    got = {r["doc_id"]: r for r in licences.document_licences(spark, stored(spark, tmp_path, texts)).collect()}
    assert (got[1]["labels"], got[1]["base_labels"], got[1]["score"]) == ("mit", "", 1.0)
    assert (got[2]["labels"], got[2]["score"]) == ("", 0.0)
    assert tuple(got[3][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")) == (8, 3, 1, 6, "apache,mit")
    assert all((got[i]["n_base"], got[i]["first_word"], got[i]["labels"]) == (0, None, "") for i in (4, 5, 6))


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(9)
    for _ in range(100):
        a, b = (rng.choices("abcd", k=rng.randint(0, 12)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        found = pages.common_lines(a, b)
        rest = iter(b)
        assert len(found) == table[-1][-1] and all(a[i] in rest for i in sorted(found))


def test_main_text_of_pages(spark):
    page = ("<html><head><title>t</title><style>p {{}}</style></head><body><nav><a>Home</a></nav><article><h1>Title {0}</h1>"
            "<p>First &amp; <b>bold</b>\n text {0}.</p><p>Second {0}</p></article><div class='sidebar'>More</div>"
            "<footer>Imprint</footer><script>x()</script></body></html>")
    rows = [(i, f"https://h.example/a/{i}", page.format(i)) for i in range(6)] + [(7, None, None), (8, "u", ""), (8, "u", "")]
    got = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    want = Counter((i, u, f"Title {i}\n\nFirst & bold text {i}.\n\nSecond {i}" if h else "") for i, u, h in rows)
    assert result(got, "page_id", "url", "text") == want


def test_template_text_without_telling_markup(spark):
    # A made-up host: plain blocks only, so that nothing but the comparison can tell template from text.
    page = "<div>Town Gazette</div><div>Since 1900</div><div>Story {0}</div><div>It happened {0} times, as people in the street told us.</div><div>Call us any day</div>"
    rows = [(i, f"https://h.example/a/{i}", page.format(i)) for i in range(5)] + [(9, "https://other.example/", page.format(9))]
    got = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1))
    texts = {r["page_id"]: r["text"] for r in got.collect()}
    assert [texts[i] for i in range(5)] == [f"Story {i}\n\nIt happened {i} times, as people in the street told us." for i in range(5)]
    assert texts[9].startswith("Town Gazette")


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory):
    """A folder with a word list in place of a real tokenizer."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    words = ["[unk]", *(f"w{i}" for i in range(50)), ",", "."]
    tokenizer = Tokenizer(models.WordLevel({w: i + 5 for i, w in enumerate(words)}, unk_token="[unk]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    folder = tmp_path_factory.mktemp("tokenizers")
    tokenizer.save(str(folder / "word_bpe_49k.json"))
    return folder


def test_packing_round_trip(spark, vocabulary):
    from tokenizers import Tokenizer

    path = str(vocabulary / "word_bpe_49k.json")
    rng = random.Random(10)
    texts = [(i, " ".join(f"w{rng.randint(0, 60)}{rng.choice(['', '', ',', '.'])}" for _ in range(rng.randint(0, 90)))) for i in range(80)]
    texts += [(100, None), (101, ""), (102, "w1 " * 3000)]
    sources = {i: "hot" if i % 3 else "cold" for i in range(80)} | {100: None}
    pieces = packing.pack(packing.tokenize(documents(spark, texts, sources), path), size=64).collect()
    parts, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"]
        parts[p["doc_id"]].append((p["start"], ids))
        windows[p["sequence_id"]].append((p["offset"], p["length"]))
    encode = Tokenizer.from_file(path).encode
    for i, text in texts:
        assert [x for _, ids in sorted(parts[i]) for x in ids] == [*encode(text or "").ids, packing.END_OF_DOCUMENT]
    assert sorted(windows) == list(range(len(windows)))
    for k, placed in windows.items():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at == 64 or (k == len(windows) - 1 and at < 64)
    assert packing.pack(packing.tokenize(documents(spark, []), path)).count() == 0


def test_windows_keep_the_shares_of_many_sources(spark):
    # Made-up token rows: one source holds half of all tokens, 20,000 small ones the rest.
    rows = [(i, f"s{i}", i % 4, 0, 50) for i in range(20_000)] + [(30_000 + i, "large", i % 4, 250_000 * (i // 4), 250_000) for i in range(4)]
    tokenized = spark.createDataFrame(rows, "doc_id long, source string, task int, before long, n_tokens long").withColumn(
        "ids", packing.F.expr("cast(concat('\\u0002', repeat('ab', cast(n_tokens as int))) as binary)"))
    pieces = packing.pack(tokenized).groupBy("sequence_id").agg(
        packing.F.sum("length").alias("n"), packing.F.sum(packing.F.expr("if(source = 'large', length, 0)")).alias("large")).collect()
    assert sum(p["n"] for p in pieces) == 2_000_000 and len(pieces) == -(-2_000_000 // 4096)
    early = [p for p in pieces if p["sequence_id"] < 0.9 * len(pieces)]
    assert all(p["n"] == 4096 and abs(p["large"] - 2048) <= 50 for p in early)


def test_corpus_pipeline_keeps_clean_documents(spark, tmp_path, vocabulary, monkeypatch):
    import corpus_pipeline

    monkeypatch.setenv("TOKENIZER_DIR", str(vocabulary))
    rng = random.Random(11)
    draw = lambda n: " ".join(f"w{rng.randint(0, 4000)}" for _ in range(n))
    passage = draw(12)
    texts = [(i, draw(60)) for i in range(40)]
    texts += [(50, texts[0][1]), (51, texts[1][1] + " more"), (52, passage), (53, None), (54, "")]
    root = stored(spark, tmp_path, texts, labels=([(1, 0)], "doc_id long, toxic int"),
                  benchmark=([("a", passage)], "item_id string, text string"))
    left = {r["doc_id"] for r in corpus_pipeline.run(spark, root).collect()}
    assert left == {*range(40), 53, 54}
