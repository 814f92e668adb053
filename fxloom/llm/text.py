"""Word splitting shared by the corpus operators.

Texts travel as UTF-8 bytes.  ``bytes`` methods treat only ASCII specially,
so lower-casing touches A-Z alone and splitting needs no regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _word_table() -> bytes:
    """Letters, digits and every non-ASCII byte stay (A-Z lower-cased); the rest becomes a space."""
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for code in range(128):
        if chr(code).isalnum():
            table[code] = ord(chr(code).lower())
    return bytes(table)


WORD_TABLE = _word_table()

#: A word of an original text, before lower-casing.
WORD_PATTERN = rb"[0-9A-Za-z\x80-\xff]+"


def words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(WORD_TABLE).split()


def tokens(text: bytes) -> list[bytes]:
    """Lower-cased runs of anything but ASCII white space."""
    return text.lower().split()


def utf8(name: str) -> Column:
    """The text column as UTF-8 bytes, empty where it is null."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")


def fold(name: str, parts: int) -> Column:
    """A row's fold from 0 to ``parts`` - 1: CRC-32 of the id as text (null: empty) modulo ``parts``."""
    return F.crc32(F.coalesce(F.col(name).cast("string"), F.lit(""))) % parts
