"""Licence detection with template markup compiled to word automata.

A template is licence wording in SPDX template markup: ``<<beginOptional>>`` to
``<<endOptional>>`` may be missing, ``<<var;...;match=".{0,N}">>`` stands for any text of up
to N characters.  Compiled, it is a row of steps over words: a word, a gap of up to N / 4
words, or a jump past an optional region.  A document carries the licence where an
automaton run covers all mandatory words exactly and in order.

Since the search may begin anywhere in a text, optional and replaceable regions at the
ends of a template decide nothing and are dropped.  What remains begins with mandatory
words, which serve as a fast literal search for the places to start runs.

Null and empty texts have no words and no licence.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm.text import utf8, words

#: Licence names as bare phrases, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

COPYRIGHT = '<<beginOptional>><<var;name="copyright";original="Copyright (c) <year> <owner>";match=".{0,400}">><<endOptional>>'
DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY <<var;name="holder";match=".{0,200}">> "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED."""

#: Licence texts and customary notices, by licence identifier.
TEMPLATES = {
    "mit": [
        COPYRIGHT + """Permission is hereby granted, free of charge, to any person obtaining a copy of
<<var;name="software";original="this software and associated documentation files";match=".{0,200}">> (the "Software"), to deal
in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do
so, subject to the following conditions: The above copyright notice and this permission notice
<<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or substantial portions of
the Software.""",
        """<<beginOptional>>Released<<endOptional>> under the <<beginOptional>>terms of the<<endOptional>> MIT License""",
    ],
    "isc": [
        COPYRIGHT + """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.""",
    ],
    "bsd-2-clause": [
        COPYRIGHT + """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. <<beginOptional>>2.<<endOptional>> Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution. """ + DISCLAIMER,
    ],
    "apache-2.0": [
        """Licensed under the Apache License, Version 2.0 <<beginOptional>>(the "License"); you may not use this file except in
compliance with the License.<<endOptional>>""",
    ],
    "gpl-2.0": [
        """under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License
<<beginOptional>>as published by the Free Software Foundation; either<<endOptional>> version 2""",
    ],
    "gpl-3.0": [
        """under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License
<<beginOptional>>as published by the Free Software Foundation<<beginOptional>>, either<<endOptional>><<endOptional>> version 3""",
    ],
    "cc-by-4.0": [
        "licensed under CC BY 4.0",
        """licensed under a Creative Commons Attribution 4.0""",
    ],
    "cc-by-nc-4.0": [
        """licensed under CC BY <<var;name="terms";original="NC";match="nc|noncommercial">> 4.0""",
        """licensed under a Creative Commons Attribution <<var;name="terms";original="NonCommercial";match="nc|noncommercial">> 4.0""",
    ],
}

MARKUP = re.compile(r'<<(beginOptional|endOptional|var)(?:;[^<>]*?match="([^"]*)")?[^<>]*>>')
GAP_MATCH = re.compile(r"\.\{0,(\d+)\}")
CHARACTERS_A_WORD = 4


class Template:
    """A licence template as an automaton over words.

    Steps are ("word", word), ("choice", words), ("gap", most words) and ("skip", step to
    go on at), the last where an optional region begins.
    """

    def __init__(self, markup: str):
        self.steps = _jumps(_trimmed(_elements(markup)))
        head = []
        for kind, value in self.steps:
            if kind != "word":
                break
            head.append(value)
        self.head = b" " + b" ".join(head) + b" "

    def match(self, document: list[bytes], first: int) -> int | None:
        """The last word of the shortest run of the template from ``first`` on."""
        threads = self._spread({0: None})
        for place in range(first, len(document)):
            following: dict[int, int | None] = {}
            for step, room in threads.items():
                kind, value = self.steps[step]
                if kind == "gap" and room:
                    following[step] = max(room - 1, following.get(step) or 0)
                elif (kind == "word" and document[place] == value) or (kind == "choice" and document[place] in value):
                    following.setdefault(step + 1, None)
            threads = self._spread(following)
            if len(self.steps) in threads:
                return place
            if not threads:
                return None
        return None

    def _spread(self, threads: dict[int, int | None]) -> dict[int, int | None]:
        """The given threads and those that reach further steps without a word."""
        done, todo = {}, list(threads.items())
        while todo:
            step, room = todo.pop()
            kind, value = self.steps[step] if step < len(self.steps) else ("end", None)
            if kind == "gap":
                room = value if room is None else room
                if step in done and (done[step] or 0) >= room:
                    continue
                todo.append((step + 1, None))
            elif step in done:
                continue
            elif kind == "skip":
                todo += [(step + 1, None), (value, None)]
            done[step] = room
        return {step: room for step, room in done.items() if step == len(self.steps) or self.steps[step][0] != "skip"}


def _elements(markup: str) -> list[tuple]:
    elements, at = [], 0
    for found in MARKUP.finditer(markup):
        elements += [("word", w) for w in words(markup[at:found.start()].encode())]
        at = found.end()
        if found[1] == "var":
            gap = GAP_MATCH.fullmatch(found[2])
            elements.append(("gap", int(gap[1]) // CHARACTERS_A_WORD) if gap
                            else ("choice", frozenset(found[2].lower().encode().split(b"|"))))
        else:
            elements.append(("begin" if found[1] == "beginOptional" else "end", None))
    return elements + [("word", w) for w in words(markup[at:].encode())]


def _trimmed(elements: list[tuple]) -> list[tuple]:
    """The template without optional regions and gaps at its ends."""
    for opening, closing in (("begin", "end"), ("end", "begin")):
        while elements and elements[0][0] in (opening, "gap"):
            depth = 0
            while True:
                depth += {opening: 1, closing: -1}.get(elements.pop(0)[0], 0)
                if not depth:
                    break
        elements = elements[::-1]
    return elements


def _jumps(elements: list[tuple]) -> list[tuple]:
    steps, open_at = [], []
    for kind, value in elements:
        if kind == "begin":
            open_at.append(len(steps))
            steps.append(None)
        elif kind == "end":
            steps[open_at[-1]] = ("skip", len(steps))
            open_at.pop()
        else:
            steps.append((kind, value))
    return steps


def places(joined: bytes, phrase: bytes) -> list[int]:
    """First words of all places of a phrase; both texts are words between single spaces."""
    found, at, word, counted = [], joined.find(phrase), 0, 0
    while at >= 0:
        word += joined.count(b" ", counted, at)
        counted = at
        found.append(word)
        at = joined.find(phrase, at + 1)
    return found


_MATCH_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()),
    ("phrases", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64())]))),
    ("licences", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))),
])


def find_licences(
    docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, phrases: dict[str, str] = PHRASES
) -> DataFrame:
    """Licence phrases and complete template matches of each document, by word position."""
    automata = [(label, Template(markup)) for label, texts in templates.items() for markup in texts]
    named = [(label, f" {phrase} ".encode()) for phrase, label in phrases.items()]

    def scan(batches):
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                document = words(text)
                joined = b" " + b" ".join(document) + b" "
                matches = [
                    {"label": label, "first": first, "last": last}
                    for label, template in automata if template.head in joined
                    for first in places(joined, template.head)
                    if (last := template.match(document, first)) is not None
                ]
                out.append({
                    "doc_id": doc_id, "n_words": len(document), "licences": matches,
                    "phrases": [{"label": label, "first": first} for label, phrase in named
                                for first in places(joined, phrase)],
                })
            yield pa.RecordBatch.from_pylist(out, schema=_MATCH_ARROW)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text")).mapInArrow(
        scan, "doc_id long, n_words long, phrases array<struct<label: string, first: long>>, "
              "licences array<struct<label: string, first: long, last: long>>")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences of every document; the score is 1 for complete wording, 0.5 for a bare name, else 0."""
    found = find_licences(spark.read.parquet(f"{root}/documents.parquet"))
    named, full = F.col("phrases.label"), F.col("licences.label")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").alias("first_word"), F.array_max("phrases.first").alias("last_word"),
        joined(named).alias("base_labels"), joined(F.concat(named, full)).alias("labels"),
        F.when(F.size("licences") > 0, 1.0).when(F.size("phrases") > 0, 0.5).otherwise(0.0).alias("score"),
    )
