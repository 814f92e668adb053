"""Fill-in-the-middle transformation: a document is cut twice and its middle part moves to the end.

The places where a text may be cut form a set of byte offsets.  It is kept in blocks of 65,536
offsets; each block takes the smallest of three containers: a list of offsets, a bitmap, or
runs.  Plain ASCII is one run per block, accented text mostly a bitmap, line ends a short list.  The numbers
of offsets before each block lead a search to the container that holds the k-th cut, and a search in
that container gives the offset, so a very long text needs little more memory than its bytes.

Where a document is cut, and whether at all, follows from a hash of its id, so reruns agree and rows
with equal ids are cut alike.  Null texts count as empty.  Empty texts, and texts that already contain
a marker, stay as they are.  An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm.text import utf8

BLOCK = 65_536
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The text itself; prefix, suffix, middle; suffix, prefix, middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"


def _characters(text: np.ndarray, low: int, high: int) -> np.ndarray:
    return (text[low:high] & 0xC0) != 0x80


def _lines(text: np.ndarray, low: int, high: int) -> np.ndarray:
    return text[low - 1:high - 1] == 10 if low else np.append(True, text[:high - 1] == 10)


#: Which bytes begin a unit that cuts keep whole.
UNITS = {"character": _characters, "line": _lines}


class Offsets:
    """Offsets below ``BLOCK`` in the smallest container."""

    def __init__(self, marked: np.ndarray):
        places = np.flatnonzero(marked)
        self.count = len(places)
        first = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        sizes = {"array": 2 * self.count, "bitmap": BLOCK // 8, "run": 4 * len(first)}
        self.kind = min(sizes, key=sizes.get)
        if self.kind == "array":
            self.places = places.astype(np.uint16)
        elif self.kind == "run":
            self.starts, self.before = places[first].astype(np.uint16), first.astype(np.uint16)
        else:
            self.bits = np.packbits(marked, bitorder="little")

    def select(self, k: int) -> int:
        """The offset with ``k`` others before it."""
        if self.kind == "array":
            return int(self.places[k])
        if self.kind == "run":
            run = int(np.searchsorted(self.before, k, "right")) - 1
            return int(self.starts[run]) + k - int(self.before[run])
        upto = np.cumsum(np.bitwise_count(self.bits), dtype=np.int32)
        byte = int(np.searchsorted(upto, k, "right"))
        earlier = int(upto[byte - 1]) if byte else 0
        return 8 * byte + int(np.flatnonzero(np.unpackbits(self.bits[byte:byte + 1], bitorder="little"))[k - earlier])


class BoundarySet:
    """All offsets at which a text may be cut, its start and end included."""

    def __init__(self, text: bytes, unit: str = "character"):
        data = np.frombuffer(text, np.uint8)
        self.containers = []
        for low in range(0, len(data) + 1, BLOCK):
            high = min(low + BLOCK, len(data))
            marked = UNITS[unit](data, low, high) if high > low else np.zeros(0, bool)
            if high < low + BLOCK:
                marked = np.append(marked, True)
            if not low:
                marked[0] = True
            self.containers.append(Offsets(marked))
        self.upto = np.cumsum([c.count for c in self.containers])

    def __len__(self) -> int:
        return int(self.upto[-1])

    def select(self, *ranks: int) -> list[int]:
        """The offsets of the cuts with the given numbers, counted from 0."""
        found = []
        for k in ranks:
            block = int(np.searchsorted(self.upto, k, "right"))
            earlier = int(self.upto[block - 1]) if block else 0
            found.append(block * BLOCK + self.containers[block].select(k - earlier))
        return found


def rearrange(text: bytes, draws: tuple[int, int, int, int], unit: str, plain: int, spm: int):
    """(units, form, units before the middle, units in it, new text); ``draws`` are any whole numbers."""
    cuts = BoundarySet(text, unit)
    n = len(cuts) - 1
    if not text or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= 100 - plain:
        return n, PLAIN, None, None, text
    first, second = sorted(d % (n + 1) for d in draws[:2])
    a, b = cuts.select(first, second)
    before, middle, after = PREFIX + text[:a], MIDDLE + text[a:b], SUFFIX + text[b:]
    form = SPM if draws[3] % 100 < spm else PSM
    return n, form, first, second - first, (after + before if form == SPM else before + after) + middle


def rebuild(text: bytes, form: str) -> bytes:
    """The original of a rearranged text."""
    if form == PLAIN:
        return text
    rest, middle = text.split(MIDDLE)
    if form == PSM:
        before, after = rest[len(PREFIX):].split(SUFFIX)
    else:
        after, before = rest[len(SUFFIX):].split(PREFIX)
    return before + middle + after


def infill(docs: DataFrame, unit: str = "character", plain_percent: int = 10, spm_percent: int = 20, seed: int = 1) -> DataFrame:
    """``doc_id``, the rearranged ``text`` and how it was made.

    ``n_units`` counts the units of the original; ``prefix_units`` and ``middle_units`` are null for texts that
    stay plain.  ``plain_percent`` of the documents stay plain by chance, ``spm_percent`` of the others begin
    with the suffix.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]

    def cut(batches):
        for batch in batches:
            drawn = zip(*(batch[f"draw{i}"].to_pylist() for i in range(4)), strict=True)
            made = [rearrange(text.as_py(), d, unit, plain_percent, spm_percent)
                    for text, d in zip(batch["text"], drawn, strict=True)]
            columns = list(zip(*made, strict=True)) or [[]] * 5
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", "n_units", "form", "prefix_units", "middle_units", "text"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"), *draws).mapInArrow(
        cut, "doc_id long, n_units long, form string, prefix_units long, middle_units long, text binary"
    ).withColumn("text", F.col("text").cast("string"))


def restore(infilled: DataFrame) -> DataFrame:
    """The rows with a further column ``original``: the text before it was rearranged."""

    def join(batches):
        for batch in batches:
            pairs = zip(batch["_text"], batch["form"].to_pylist(), strict=True)
            originals = pa.array([rebuild(text.as_py(), form) for text, form in pairs], pa.binary())
            kept = batch.drop_columns(["_text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, originals], [*kept.schema.names, "original"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in infilled.schema)
    return infilled.withColumn("_text", F.col("text").cast("binary")).mapInArrow(
        join, f"{schema}, original binary").withColumn("original", F.col("original").cast("string"))


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """How every document was cut, with digests of the new text and of the original rebuilt from it."""
    made = restore(infill(spark.read.parquet(f"{root}/documents.parquet")))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"), F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(F.col("original").cast("binary"), 256).alias("restored_sha256"))
