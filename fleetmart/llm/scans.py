"""Running values over arrays and cuts of long texts, with built-in functions.

Spark has no running sum over an array, and ``substring`` walks a text from its
start.  Used once per match, either makes a text with many matches cost the square
of its length.  These expressions work in blocks, so the cost stays close to linear.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements of a block are merged one by one, then whole blocks are.
BLOCK_BITS = 8
#: Code points of a page of text.
PAGE = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, start: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each of ``values`` (int) the merged values before it.

    ``merge`` is associative and ``start`` changes nothing in it, such as 0 for sums.
    """
    def scan(items: Column) -> Column:
        last = lambda done: F.get(done, F.size(done) - 1)
        return F.aggregate(items, F.array(start), lambda done, x: F.concat(done, F.array(merge(last(done), x))))

    def blocks(items: Column) -> Column:
        size = 1 << BLOCK_BITS
        return F.transform(F.sequence(F.lit(0), F.shiftright(F.size(items), BLOCK_BITS)),
                           lambda b: scan(F.slice(items, b * size + 1, F.lit(size))))

    def joined(scanned: Column) -> Column:
        totals = F.transform(scanned, lambda block: F.get(block, F.size(block) - 1))
        before = F.slice(scan(totals), F.lit(1), F.size(scanned))
        return F.flatten(F.zip_with(scanned, before, lambda block, total: F.transform(
            F.slice(block, F.lit(1), F.size(block) - 1), lambda x: merge(total, x))))

    return let(let(values, blocks), joined)


def pages_of(text: Column) -> Column:
    """``text`` as an array of pages for :func:`cut`."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))


def cut(pages: Column, start: Column, end: Column) -> Column:
    """The code points from ``start`` up to ``end`` of a text given as :func:`pages_of`."""
    page = lambda at: F.floor(at / PAGE).cast("int")
    pieces = F.transform(F.sequence(page(start), page(end - 1)), lambda i: F.substring(
        F.get(pages, i), F.greatest(start - i * PAGE, F.lit(0)) + 1, F.least(end - i * PAGE, F.lit(PAGE)) - F.greatest(start - i * PAGE, F.lit(0))))
    return F.when(end > start, F.array_join(pieces, "")).otherwise("")
