"""Column expressions shared by the text operators.

All of them treat a null text as an empty one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

GAP = r"[\x20\x09-\x0D]+"
ASCII_SEPARATORS = "".join(chr(i) for i in range(128) if not chr(i).isalnum())


def text_of(column: str | Column) -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words(text: Column) -> Column:
    """Words between spaces, tabs and line ends, in order."""
    return F.array_remove(F.split(text, GAP), "")


def plain_words(text: Column) -> Column:
    """Runs of ASCII letters and digits and non-ASCII characters, with A-Z in
    lower case.  One character map turns every separator into a space.
    """
    mapped = F.translate(
        text,
        string.ascii_uppercase + ASCII_SEPARATORS,
        string.ascii_lowercase + " " * len(ASCII_SEPARATORS),
    )
    return F.array_remove(F.split(mapped, " "), "")


def bucket(doc_id: str | Column, n: int) -> Column:
    """CRC-32 of the id written as text, modulo ``n``: a stable split of rows."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string")) % n, F.lit(0))
