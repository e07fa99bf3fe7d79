"""Secret detection: fixed patterns plus character Markov models.

Three patterns find assigned values, access keys and long hexadecimal runs.
Beyond them, two first-order Markov models over characters, one of random
strings and one of ordinary identifiers, score every long token; tokens whose
log-likelihood ratio per character favours the random model are secrets too.
The models are transition counts of labelled samples, so fitting is a grouped
count and scoring is an array lookup, both with built-in functions.

Positions count code points from 0, ends exclusive.  Defined results: a null
text is empty and has no spans; an empty sample gives a model that finds
nothing; equal rows get equal spans; other columns pass through unless they
carry the name of a result column.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.scans import cut, let, pages_of, running
from fleetmart.llm.text import text_of

KINDS = ("assign", "access", "hex")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
MIN_ASSIGNED = 6

TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
SIZE = len(ALPHABET) + 1

#: Rank of tokens found by the model, after the three patterns.
RANDOM = 4
#: Beyond every position.
FAR = 2**31 - 1
HITS = "array<struct<start:int,rank:int,kind:string,end:int,hit:string>>"


@dataclass(frozen=True)
class TokenModel:
    """Log-likelihood ratio (random over ordinary) of each character pair, row
    by row in the order of ``ALPHABET``; the last place stands for any other."""

    ratios: tuple[float, ...]
    threshold: float = 0.5


def _pairs(token: Column) -> Column:
    """The place in ``ratios`` of each pair of neighbouring characters."""
    letters = F.regexp_extract_all(token, F.lit("(?s)."), F.lit(0))
    places = F.transform(letters, lambda c: (F.position(c, F.lit(ALPHABET)) + (SIZE - 1)) % SIZE)
    return let(places, lambda p: F.zip_with(
        F.slice(p, F.lit(1), F.size(p) - 1), F.slice(p, F.lit(2), F.size(p) - 1), lambda one, two: one * SIZE + two))


def fit_token_model(samples: DataFrame, threshold: float = 0.5) -> TokenModel:
    """Count character transitions of ``token`` by the label ``is_secret``.

    Equal tokens are counted before they are taken apart.  Pseudo-counts
    take all next characters as equally likely in random strings, and as likely as
    they are overall in ordinary ones.  At most ``2 * SIZE**2`` grouped rows
    reach the driver, however large the sample is.
    """
    tokens = samples.where("is_secret IS NOT NULL AND length(token) > 1").groupBy("is_secret", "token").count()
    pairs = tokens.select(
        "is_secret",
        "count",
        F.explode(_pairs(F.col("token"))).alias("pair"),
    )
    counts = {True: [0.0] * SIZE**2, False: [0.0] * SIZE**2}
    for row in pairs.groupBy("is_secret", "pair").agg(F.sum("count").alias("total")).collect():
        counts[row["is_secret"]][row["pair"]] += row["total"]
    if not any(counts[True]) or not any(counts[False]):
        return TokenModel((0.0,) * SIZE**2, threshold)
    total = sum(counts[False]) + SIZE
    expected = {True: [1.0] * SIZE, False: [(sum(counts[False][c::SIZE]) + 1) * SIZE / total for c in range(SIZE)]}

    def chance(label: bool, pair: int) -> float:
        row, column = divmod(pair, SIZE)
        seen = counts[label][row * SIZE:(row + 1) * SIZE]
        return (seen[column] + expected[label][column]) / (sum(seen) + SIZE)

    ratios = tuple(math.log(chance(True, pair) / chance(False, pair)) for pair in range(SIZE**2))
    return TokenModel(ratios, threshold)


def _matches(text: str, pattern: str, rank: int, kind: str) -> Column:
    """Spans of all matches with the matched text as ``hit``, from the lengths of
    matches and of what lies between."""
    text = F.col(text)
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("length"), hit.alias("hit")))
    found = let(F.filter(parts, lambda part: part["hit"].isNotNull()), lambda parts: F.zip_with(
        parts, running(F.transform(parts, lambda part: part["gap"] + part["length"]), F.lit(0), lambda a, b: a + b),
        lambda part, at: F.struct(
            (at + part["gap"]).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
            (at + part["gap"] + part["length"]).alias("end"), part["hit"].alias("hit"))))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(HITS))


def _spans(hits: Column) -> Column:
    return F.transform(hits, lambda s: F.struct(*(s[name].alias(name) for name in ("start", "rank", "kind", "end"))))


def base_spans(frame: DataFrame, text: str, target: str) -> DataFrame:
    """``frame`` with the pattern spans of ``text`` as the array ``target``, sorted by start."""
    assigned = F.filter(_matches(text, ASSIGN, 1, KINDS[0]),
                        lambda s: F.length(F.regexp_extract(s["hit"], ASSIGN, 2)) >= MIN_ASSIGNED)
    found = F.concat(assigned, _matches(text, ACCESS, 2, KINDS[1]), _matches(text, HEX, 3, KINDS[2]))
    return frame.withColumn(target, F.array_sort(_spans(found)))


def _score(token: Column, ratios: Column) -> Column:
    """Mean log-likelihood ratio per character pair."""
    return F.aggregate(_pairs(token), F.lit(0.0), lambda sum, pair: sum + F.get(ratios, pair)) / (F.length(token) - 1)


def _untouched(tokens: Column, base: Column) -> Column:
    """The ``tokens`` that no span of ``base`` overlaps.

    In one list sorted by start, a token is free if the pattern spans before it end
    by its start and those after it start from its end on.
    """
    is_token = lambda s: s["rank"] == RANDOM
    marked = F.concat(F.transform(base, lambda s: s.withField("hit", F.lit(None).cast("string"))), tokens)

    def free(spans: Column) -> Column:
        ends = F.transform(spans, lambda s: F.when(is_token(s), 0).otherwise(s["end"]))
        starts = F.transform(F.reverse(spans), lambda s: F.when(is_token(s), FAR).otherwise(s["start"]))
        bounds = F.arrays_zip(running(ends, F.lit(0), F.greatest).alias("before"),
                              F.reverse(running(starts, F.lit(FAR), F.least)).alias("after"))
        checked = F.zip_with(spans, bounds, lambda s, bound: F.when(
            is_token(s) & (bound["before"] <= s["start"]) & (bound["after"] >= s["end"]), s))
        return F.filter(checked, lambda s: s.isNotNull())

    return let(F.array_sort(marked), free)


def find_secrets(documents: DataFrame, model: TokenModel) -> DataFrame:
    """``documents`` with ``base_spans`` and ``secret_spans``, sorted by start.

    ``secret_spans`` holds the pattern spans and, as kind ``random``, every long
    token that the model finds random and no pattern span touches.
    """
    frame = documents.drop("base_spans", "secret_spans").withColumn("_t", text_of("text"))
    frame = base_spans(frame, "_t", "base_spans").withColumn("_long", _matches("_t", TOKEN, RANDOM, "random"))
    # One literal, not thousands: building those takes longer than many a job.
    ratios = F.split(F.lit(",".join(map(repr, model.ratios))), ",").cast("array<double>")
    base = F.col("base_spans")
    added = F.filter(_untouched(F.col("_long"), base), lambda s: _score(s["hit"], ratios) > model.threshold)
    return frame.select(
        *(c for c in documents.columns if c not in ("base_spans", "secret_spans")),
        "base_spans",
        F.when(F.size("_long") > 0, F.array_sort(F.concat(base, _spans(added)))).otherwise(base).alias("secret_spans"),
    )


def span_text(spans: str) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def labelled_tokens(documents: DataFrame, max_documents: int = 10_000) -> DataFrame:
    """Samples for ``fit_token_model`` from about ``max_documents`` texts, chosen by hash.

    What the patterns catch is labelled a secret; other runs of eight or more
    letters, digits and joining marks are ordinary.
    """
    total = max(documents.count(), 1)
    text = text_of("text")
    if total > max_documents:
        documents = documents.where(F.pmod(F.xxhash64("text"), F.lit(total)) < max_documents)
    frame = documents.select(text.alias("_t"))
    secret = F.concat(
        F.regexp_extract_all("_t", F.lit(HEX), F.lit(0)),
        F.regexp_extract_all("_t", F.lit(ACCESS), F.lit(0)),
        F.filter(F.regexp_extract_all("_t", F.lit(ASSIGN), F.lit(2)), lambda value: F.length(value) >= MIN_ASSIGNED),
    )
    frame = frame.withColumn("_s", secret).withColumn(
        "_o", F.array_except(F.regexp_extract_all("_t", F.lit(r"[A-Za-z0-9+/_=-]{8,}"), F.lit(0)), "_s")
    )
    both = F.array(F.struct(F.lit(True).alias("is_secret"), F.col("_s").alias("tokens")),
                   F.struct(F.lit(False).alias("is_secret"), F.col("_o").alias("tokens")))
    return frame.select(F.explode(both).alias("x")).select("x.is_secret", F.explode("x.tokens").alias("token"))


def redact(documents: DataFrame, spans: str = "secret_spans", mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with every span of ``text`` replaced by ``mark``; overlapping
    spans are replaced as one.  Null texts stay null."""
    def rebuilt(source: Column) -> Column:
        pages, found = source["pages"], source["spans"]
        ends = F.transform(found, lambda s: s["end"])
        kept = F.zip_with(found, running(ends, F.lit(0), F.greatest), lambda s, at: F.when(
            s["start"] >= at, F.concat(cut(pages, at, s["start"]), F.lit(mark))))
        return F.concat(F.array_join(kept, ""), cut(pages, F.array_max(ends), source["length"]))

    source = F.struct(pages_of(F.col("text")).alias("pages"), F.array_sort(spans).alias("spans"), F.length("text").alias("length"))
    return documents.withColumn("text", F.when(F.size(spans) > 0, let(source, rebuilt)).otherwise(F.col("text")))
