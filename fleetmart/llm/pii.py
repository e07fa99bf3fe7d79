"""Format-preserving pseudonyms for personal data.

Phone numbers, payment cards, IPv4 addresses, social security numbers, e-mail
addresses and dates are found by pattern and validated (check digit, value
ranges, calendar).  Each one is replaced by another valid value of the same
format: a keyed Feistel network permutes the values of a format, so equal values
get equal pseudonyms in every document, different values stay different, and
records remain linkable without showing the original.

Defined results: a null text stays null and an empty one empty, with no spans;
equal texts get equal results; other columns pass through unless they carry the
name of a result column.
"""

from __future__ import annotations

import datetime
import hashlib
import hmac
import math
import re
import string
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of ``range(size)``: a Feistel network over pairs of
    digits in base ceil(sqrt(size)), walked until the result is in range."""
    if size < 2:
        return value
    base = math.isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, base)
        for turn in range(ROUNDS):
            digest = hmac.digest(key, f"{tweak}:{size}:{turn}:{right}".encode(), hashlib.sha256)
            left, right = right, (left + int.from_bytes(digest[:16], "big")) % base
        value = left * base + right
        if value < size:
            return value


def check_digit(digits: str) -> str:
    """The Luhn digit that makes ``digits`` plus itself valid."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        doubled = int(digit) * (2 - i % 2)
        total += doubled - 9 * (doubled > 9)
    return str(-total % 10)


def _refill(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced in order."""
    source = iter(digits)
    return "".join(next(source) if c.isdigit() else c for c in pattern)


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def _number(text: str, key: bytes, tweak: str, fixed: int = 0) -> str:
    """``text`` with all digits after the first ``fixed`` permuted together."""
    digits = _digits(text)
    moved = digits[fixed:]
    return _refill(text, digits[:fixed] + str(permute(int(moved), 10 ** len(moved), key, tweak)).zfill(len(moved)))


def card(text: str, key: bytes) -> str | None:
    digits = _digits(text)
    if not 13 <= len(digits) <= 19 or check_digit(digits[:-1]) != digits[-1]:
        return None
    body = str(permute(int(digits[:-1]), 10 ** (len(digits) - 1), key, "card")).zfill(len(digits) - 1)
    return _refill(text, body + check_digit(body))


def phone(text: str, key: bytes) -> str | None:
    digits = _digits(text)
    if not 10 <= len(digits) <= 15:
        return None
    return _number(text, key, "phone", len(digits) - 10)


def ip_address(text: str, key: bytes) -> str | None:
    parts = [int(part) for part in text.split(".")]
    if max(parts) > 255 or any(len(part) > 1 and part[0] == "0" for part in text.split(".")):
        return None
    moved = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip")
    return ".".join(map(str, moved.to_bytes(4, "big")))


def social_security(text: str, key: bytes) -> str | None:
    area, group, serial = (int(part) for part in text.split("-"))
    areas = [n for n in range(1, 900) if n != 666]
    if area not in areas or not group or not serial:
        return None
    value = (areas.index(area) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(permute(value, len(areas) * 99 * 9999, key, "ssn"), 9999)
    area, group = divmod(rest, 99)
    return f"{areas[area]:03}-{group + 1:02}-{serial + 1:04}"


def date(text: str, key: bytes) -> str | None:
    """Year-month-day or day-month-year; the pseudonym lies in the same century."""
    parts = re.split(r"([-/.])", text)
    order = (0, 2, 4) if len(parts[0]) == 4 else (4, 2, 0)
    try:
        day = datetime.date(*(int(parts[i]) for i in order))
    except ValueError:
        return None
    first = datetime.date(max(day.year // 100 * 100, 1), 1, 1)
    last = datetime.date(day.year // 100 * 100 + 99, 12, 31)
    moved = first + datetime.timedelta(permute((day - first).days, (last - first).days + 1, key, "date"))
    for i, value in zip(order, (moved.year, moved.month, moved.day)):
        parts[i] = str(value).zfill(4 if i == order[0] else 2)
    return "".join(parts)


ALPHANUMERIC = string.digits + string.ascii_lowercase


def email(text: str, key: bytes) -> str | None:
    """Letters and digits of the local part are permuted together, by up to 48; dots, signs and
    the domain stay.  A local part with other letters becomes a hash of 24 characters."""
    local, domain = text.rsplit("@", 1)
    local = local.lower()
    if not local.isascii():
        value = int.from_bytes(hmac.digest(key, local.encode(), hashlib.sha256), "big") % 36**24
        return f"{_base36(value, 24)}@{domain}"
    plain = "".join(c for c in local if c.isalnum())
    moved = ""
    for at in range(0, len(plain), 48):
        part = plain[at: at + 48]
        moved += _base36(permute(int(part, 36), 36 ** len(part), key, "email" + plain[:at]), len(part))
    source = iter(moved)
    return "".join(next(source) if c.isalnum() else c for c in local) + f"@{domain}"


def _base36(value: int, length: int) -> str:
    out = ""
    for _ in range(length):
        value, digit = divmod(value, 36)
        out = ALPHANUMERIC[digit] + out
    return out


DOMAIN = re.compile(r"[\w-]+(?:\.[\w-]+)+")
LOCAL = re.compile(r"[\w.+-]")


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every e-mail address, found from its at sign both ways, so that
    a long run of letters is read once."""
    at, end = text.find("@"), 0
    while at >= 0:
        start, domain = at, DOMAIN.match(text, at + 1)
        while domain and start > end and LOCAL.match(text, start - 1):
            start -= 1
        if start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", at + 1)


PATTERNS: tuple[tuple[str, str, Callable[[str, bytes], str | None]], ...] = (
    ("ip", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", ip_address),
    ("date", r"(?<![\w/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}([/.])\d{2}\1\d{4})(?![\w/-])", date),
    ("ssn", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", social_security),
    ("card", r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])", card),
    ("phone", r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)|(?<!\w)\+\d(?:[ .-]?\d){9,14}(?!\w)", phone),
)
MAKERS = {"email": email} | {kind: replace for kind, _, replace in PATTERNS}


def _spans_of(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


FINDERS = {"email": email_spans} | {kind: _spans_of(pattern) for kind, pattern, _ in PATTERNS}


def pseudonymize_text(text: str, key: bytes, replace: Callable[[str, str], str | None]) -> tuple[str, list[tuple[str, int, int]]]:
    """The new text, and ``(kind, start, end)`` of each replaced value in the old one.
    Where patterns overlap, the earlier listed kind wins."""
    spans: list[tuple[int, int, str, str]] = []
    taken = bytearray(len(text))
    for kind, find in FINDERS.items():
        for start, end in find(text):
            new = None if 1 in taken[start:end] else replace(kind, text[start:end])
            if new is not None:
                spans.append((start, end, kind, new))
                taken[start:end] = b"\1" * (end - start)
    out, at = [], 0
    for start, end, _, new in sorted(spans):
        out += [text[at:start], new]
        at = end
    return "".join(out) + text[at:], [(kind, start, end) for start, end, kind, _ in sorted(spans)]


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced, and ``pii_spans``:
    kind, start and end (code points of the old text) of every replaced value."""
    carried = [c for c in documents.columns if c not in ("text", "pii_spans")]
    span = "array<struct<kind:string,start:int,end:int>>"
    schema = documents.select(*carried, "text").withColumn("pii_spans", F.array().cast(span)).schema
    secret = key.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replace = lru_cache(maxsize=100_000)(lambda kind, value: MAKERS[kind](value, secret))
        kind_of = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            column = batch.column("text")
            # Only texts with a digit or an at sign can hold any of the kinds.
            worth = pc.fill_null(pc.match_substring_regex(column, r"[@\pN]"), False)
            texts, spans = [None] * len(batch), [[]] * len(batch)
            for row in pc.indices_nonzero(worth).to_pylist():
                texts[row], found = pseudonymize_text(column[row].as_py(), secret, replace)
                spans[row] = [{"kind": k, "start": s, "end": e} for k, s, e in found]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carried), pc.coalesce(pa.array(texts, column.type), column), pa.array(spans, kind_of)],
                [*carried, "text", "pii_spans"],
            )

    return documents.select(*carried, "text").mapInArrow(run, schema)
