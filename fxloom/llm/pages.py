"""Main text of web pages by differencing pages with near URLs.

Pages are sorted by host and URL path, so a page's neighbours are the pages of its host with
the nearest paths, most likely made from the same template.  The text lines of a page
are aligned with those of its neighbours by longest common subsequence, and shared lines are
template text and deleted.

Markup settles what a comparison cannot know.  Menus, forms, adverts and the like are never
main text, shared or not.  Where an ``article`` or ``main`` element exists, nothing outside it
counts, its paragraphs, headings, list items and cells stay, as articles may quote the same
sentence, and its other lines are template text if both neighbours share them.  A neighbour that shares most of the article's text is a copy of the page, not
just of its template, and is ignored.

Range partitioning splits a host of any size over tasks; only a page and its two
neighbours are in memory at a time.  Where a range ends, the other neighbour decides.

A null page gives empty text.  Pages without a URL form one host.  Repeated pages are copies.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title|math|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>", re.S | re.I)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
PROSE = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NEVER_MAIN = frozenset("nav header footer aside form head menu button dialog".split())
#: Words of class, id and role attributes that mark a part as something else than main text.
OTHER_PARTS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer "
    "header menu nav navbar navigation newsletter notice notices popup promo promotion related reply replies share "
    "sharing sidebar social sponsored subscribe toolbar widget".split())
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
COPY_SHARE = 0.5


@dataclass
class Page:
    """Text lines of a page.

    ``article`` marks lines in the main element, ``prose`` those in elements for running text and ``other``
    those that never count.
    """

    lines: list[str]
    article: list[bool]
    prose: list[bool]
    other: list[bool]

    @classmethod
    def parse(cls, source: str) -> Page:
        page, parts, at = cls([], [], [], []), [], 0
        skipped, depth, articles, block = "", 0, [], ""

        def close_line():
            line = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if line:
                page.lines.append(line)
                page.article.append(bool(articles))
                page.prose.append(block in PROSE)
                page.other.append(bool(skipped))

        for found in MARKUP.finditer(source):
            parts.append(source[at:found.start()])
            at = found.end()
            tag = (found[3] or "").lower()
            if tag == "br":
                parts.append(" ")
            begins_other = bool(tag) and not skipped and not found[2] and _is_other(tag, found[4])
            if not tag or (tag not in BLOCKS and tag != skipped and not begins_other):
                continue
            close_line()
            if tag in VOID:
                continue
            block = "" if found[2] else tag
            if skipped:
                depth += (tag == skipped) * (-1 if found[2] else 1)
                skipped = skipped if depth else ""
            elif found[2]:
                if tag in articles:
                    del articles[len(articles) - 1 - articles[::-1].index(tag):]
            elif begins_other:
                skipped, depth = tag, 1
            elif tag in ("article", "main"):
                articles.append(tag)
        parts.append(source[at:])
        close_line()
        return page

    def text(self, before: Page | None, after: Page | None) -> str:
        """The lines that remain after comparison with the neighbours, as paragraphs."""
        has_article = any(a and not o for a, o in zip(self.article, self.other, strict=True))
        shared = [common_lines(self.lines, near.lines) for near in (before, after) if near and not self._is_copy(near)]
        some = set().union(*shared)
        both = shared[0] & shared[1] if len(shared) == 2 else set()
        return "\n\n".join(
            line for i, line in enumerate(self.lines)
            if not self.other[i] and (self.article[i] and (self.prose[i] or i not in both) if has_article else i not in some))

    def _is_copy(self, near: Page) -> bool:
        own = [line for line, other in zip(self.lines, self.other, strict=True) if not other]
        theirs = {line for line, other in zip(near.lines, near.other, strict=True) if not other}
        return sum(len(x) for x in own if x in theirs) > COPY_SHARE * sum(map(len, own))


def _is_other(tag: str, attributes: str) -> bool:
    if tag in NEVER_MAIN:
        return True
    if tag in VOID or tag in ("html", "body", "article", "main") or "=" not in attributes:
        return False
    return any(word in OTHER_PARTS for names in NAMES.findall(attributes) for word in re.split(r"[^a-z]+", names.lower()))


def common_lines(left: list[str], right: list[str]) -> set[int]:
    """Places in ``left`` of a longest common subsequence of both line lists.

    Longest increasing chain through the matching places, which are few when lines rarely repeat.
    """
    places: dict[str, list[int]] = {}
    for i in range(len(right) - 1, -1, -1):
        places.setdefault(right[i], []).append(i)
    ends: list[int] = []
    chains: list[tuple] = []
    for i, line in enumerate(left):
        for j in places.get(line, ()):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(chain)
            elif j < ends[k]:
                ends[k], chains[k] = j, chain
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def _difference(batches):
    """Main texts of pages that arrive sorted by host and path."""
    waiting: list[tuple] = []  # the page before the current one, if of its host, and the current one
    columns = ["page_id", "url", "text"]

    def finish(after):
        before, (host, row, page) = waiting[-2] if len(waiting) > 1 else None, waiting[-1]
        near = [x[2] if x and x[0] == host else None for x in (before, after)]
        return {**row, "text": page.text(*near)}

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            current = (row["host"], {"page_id": row["page_id"], "url": row["url"]}, Page.parse(row["html"] or ""))
            if waiting:
                out.append(finish(current))
            waiting = [*waiting[-1:], current]
        yield pa.RecordBatch.from_pylist(out, schema=_TEXT_ARROW).select(columns)
    if waiting:
        yield pa.RecordBatch.from_pylist([finish(None)], schema=_TEXT_ARROW)


_TEXT_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Page id, URL and main text of every page."""
    address = F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    return (
        pages.select(
            F.lower(F.regexp_extract(address, r"^[^/?#]*", 0)).alias("host"),
            F.regexp_extract(address, r"^[^/?#]*([^?#]*)", 1).alias("path"),
            F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
            F.col("html").cast("string").alias("html"))
        .repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id", "url")
        .drop("path").mapInArrow(_difference, "page_id long, url string, text string")
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet")).withColumn(
        "n_chars", F.length("text").cast("long"))
