"""Document quality rules: a table of thresholds compiled into one projection.

Each rule bounds one ratio of a document.  ``quality_rules`` adds the counts,
the ratios' verdict and two fixed checks as columns of the same row, so the
whole table is judged in one scan without a shuffle.

Defined results: a null or empty text has no words and fails the length check;
equal rows get equal verdicts; an empty table gives an empty result; other
columns pass through unless they carry the name of a result column.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.text import text_of, words

WINDOW = 8

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was which with "
    "als auf das dem den der des die ein eine im ist mit nicht sich und von zu "
    "au avec dans de des du en est et la le les pas par pour que qui sur un une "
    "al con del el en es la las los para por que se un una y"
).split()


@dataclass(frozen=True)
class Threshold:
    """Keep documents whose ``metric`` lies between ``low`` and ``high``."""

    metric: str
    low: float = float("-inf")
    high: float = float("inf")


THRESHOLDS = (
    Threshold("mean_word_length", 2.0, 15.0),
    Threshold("symbol_ratio", high=0.1),
    Threshold("exclamation_ratio", high=0.1),
    Threshold("stop_word_ratio", low=0.02),
    Threshold("duplicate_line_ratio", high=0.5),
)

#: Ratios that thresholds may name, as SQL over the counted columns.
METRICS = {
    "mean_word_length": "word_chars / n_words",
    "symbol_ratio": "n_symbols / n_words",
    "exclamation_ratio": "n_exclamations / n_words",
    "stop_word_ratio": "n_stop_words / n_words",
    "duplicate_line_ratio": "n_dup_lines / n_lines",
}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def verdict(thresholds: tuple[Threshold, ...]) -> Column:
    """One boolean expression that holds where every threshold is met."""
    tests = []
    for rule in thresholds:
        value = F.expr(METRICS[rule.metric])
        if rule.low != float("-inf"):
            tests.append(value >= rule.low)
        if rule.high != float("inf"):
            tests.append(value <= rule.high)
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def _window_hashes(frame: DataFrame, source: str, target: str) -> DataFrame:
    """Hash of every run of eight words, by doubling: pairs, fours, eights."""
    for step, items in ((1, source), (2, target), (4, target)):
        shifted = F.slice(items, step + 1, F.greatest(F.size(items), F.lit(1)))
        frame = frame.withColumn(target, F.zip_with(items, shifted, lambda a, b: F.xxhash64(a, b)))
    return frame.withColumn(target, F.slice(target, 1, F.greatest(F.size(target) - (WINDOW - 1), F.lit(0))))


def _covered_words(hashes: str) -> Column:
    """Words inside windows that occur at least twice, each counted once."""
    return F.expr(f"""
        CASE WHEN size(array_distinct({hashes})) = size({hashes}) THEN 0L
        ELSE aggregate(
            array_sort(flatten(transform(
                array(array_sort(transform({hashes}, (h, i) -> struct(h AS h, i AS i)))),
                s -> transform(
                    filter(
                        zip_with(s, zip_with(slice(concat(array(NULL), s), 1, size(s)),
                                             slice(concat(s, array(NULL)), 2, size(s)),
                                             (before, after) -> struct(before.h AS b, after.h AS a)),
                                 (x, near) -> struct(x.i AS i, x.h <=> near.b OR x.h <=> near.a AS twice)),
                        x -> x.twice),
                    x -> x.i)))),
            struct(0L AS n, CAST(-{WINDOW} AS INT) AS last),
            (acc, i) -> struct(acc.n + least({WINDOW}, i - acc.last) AS n, i AS last),
            acc -> acc.n)
        END""")


def quality_rules(documents: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS,
                  min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """``documents`` with counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of the words inside repeated eight-word runs.
    ``kept``: not ``base_failed`` and within every threshold.
    """
    results = [*COUNTS, "base_failed", "kept"]
    frame = documents.drop(*results).withColumn("_t", text_of("text"))
    frame = frame.withColumn("_w", words(F.col("_t")))
    frame = _window_hashes(frame, "_w", "_h")
    stops = sorted({*STOP_WORDS, *(word.capitalize() for word in STOP_WORDS)})
    frame = frame.withColumn("_lines", F.filter(F.split("_t", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    counts = {
        "n_words": F.size("_w"),
        "word_chars": F.length(F.array_join("_w", "")),
        "n_symbols": F.length("_t") - F.length(F.regexp_replace("_t", r"[#*$%&|<>]", "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _covered_words("_h"),
        "n_lines": F.size("_lines"),
        "n_exclamations": F.length("_t") - F.length(F.replace("_t", F.lit("!"), F.lit(""))),
        "n_stop_words": F.size(F.filter("_w", lambda word: word.isin(stops))),
    }
    carried = [c for c in documents.columns if c not in results]
    extra = [name for name in counts if name not in COUNTS]
    counted = frame.select(
        F.struct(*carried).alias("_row"), *(value.cast("long").alias(name) for name, value in counts.items())
    )
    base_failed = (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent
    )
    judged = counted.withColumn("base_failed", base_failed)
    judged = judged.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(verdict(thresholds)))
    return judged.drop(*extra).select("_row.*", *results)
