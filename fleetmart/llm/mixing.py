"""Mixing text sources to target weights.

Each source's weight is its share of all tokens raised to an exponent and
normalised: 1 keeps the natural shares, 0 makes all sources equal.  The exponent
is found by bisection, to reach a wanted entropy or to repeat no source more
than a limit.  The weights are realised block by block: every source is cut into
blocks by hash, each epoch visits its blocks in another keyed order, and the last
epoch stops when the source's token budget is used up.

Defined results: null sources form one source; a null or empty text has no
tokens and appears in whole epochs like any other; repeated rows are all placed;
an empty table gives an empty mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetmart.llm.text import text_of, words

MAX_SOURCES = 1_000_000


def tempered(shares: list[float], exponent: float) -> list[float]:
    largest = max(shares)
    raised = [(share / largest) ** exponent if share > 0 else 0.0 for share in shares]
    return [value / sum(raised) for value in raised]


def repeats(shares: list[float], exponent: float) -> float:
    """Epochs of the most repeated source when the least repeated one is used once."""
    epochs = [weight / share for weight, share in zip(tempered(shares, exponent), shares) if share > 0]
    return max(epochs) / min(epochs)


def entropy(weights: list[float]) -> float:
    return -sum(w * math.log(w) for w in weights if w > 0)


def find_exponent(shares: list[float], max_repeats: float | None = None, target_entropy: float | None = None) -> float:
    """Smallest exponent in 0..1 that repeats no source more than ``max_repeats``, or the
    one whose weights have ``target_entropy``; both fall as it grows.

    An entropy below that of the shares themselves takes an exponent above 1.  One that no
    exponent reaches raises ``ValueError``.
    """
    if (max_repeats is None) == (target_entropy is None):
        raise ValueError("give either max_repeats or target_entropy")
    low, high = 0.0, 1.0
    if max_repeats is not None:
        too_flat = lambda exponent: repeats(shares, exponent) > max_repeats
    else:
        too_flat = lambda exponent: entropy(tempered(shares, exponent)) > target_entropy
        most, least = entropy(tempered(shares, 0.0)), math.log(shares.count(max(shares)))
        if not least - 1e-9 <= target_entropy <= most + 1e-9:
            raise ValueError(f"the entropy of these sources can be {least:.4f} to {most:.4f}, not {target_entropy}")
        while too_flat(high) and high < 2.0**60:
            high *= 2
    if not too_flat(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def mix_sources(documents: DataFrame, max_repeats: float | None = None, target_entropy: float | None = None,
                budget: int | None = None, blocks: int = 256, seed: int = 0) -> DataFrame:
    """``documents`` once per use, with ``epoch`` (from 0), ``block`` and ``place``.

    Weights follow ``max_repeats`` or ``target_entropy``, see :func:`find_exponent`; without
    either, no source is repeated more than twice.
    ``budget`` is the mix's number of tokens; by default it is the smallest one
    that uses every document at least once.  Reading the rows by ``block``, and by
    ``place`` inside it, gives every stretch of the mix the same weights.  A
    source's tokens miss its weight by at most one of its ``blocks``, whose number
    is a power of two.
    """
    if blocks & (blocks - 1):
        raise ValueError("blocks must be a power of two")
    if max_repeats is None and target_entropy is None:
        max_repeats = 2.0
    tokens = F.size(words(text_of("text"))).cast("long")
    part = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(blocks)).cast("int")
    source = F.coalesce(F.col("source"), F.lit(""))
    sizes = documents.select(source.alias("_source"), part.alias("_part"), tokens.alias("_n"))
    sizes = sizes.groupBy("_source", "_part").agg(F.sum("_n").alias("_n"))
    sizes = sizes.persist()
    totals = sizes.groupBy("_source").agg(F.sum("_n").alias("n")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    everything = sum(row["n"] for row in totals)
    shares = [row["n"] / everything if everything else 0.0 for row in totals]
    epochs = [1.0] * len(totals)
    if everything:
        weights = tempered(shares, find_exponent(shares, max_repeats, target_entropy))
        ratio = [w / s if s else 1.0 for w, s in zip(weights, shares)]
        scale = budget / everything if budget is not None else 1 / min(r for r, s in zip(ratio, shares) if s)
        epochs = [r * scale if s else 1.0 for r, s in zip(ratio, shares)]
    spark = documents.sparkSession
    plan = spark.createDataFrame([(r["_source"], r["n"], e) for r, e in zip(totals, epochs)], "_source string, _total long, _epochs double")

    # The last, partial epoch takes blocks in its own order while the budget lasts.
    last = F.floor(F.col("_epochs") + 1e-9)

    def turn(epoch: Column) -> Column:
        """When the epoch visits a block: an odd multiple plus a shift permutes 0..blocks-1."""
        key = F.pmod(F.xxhash64(F.lit(seed), epoch, "_source"), F.lit(blocks * blocks))
        return F.pmod(F.col("_part") * (2 * F.floor(key / blocks) + 1) + key, F.lit(blocks))

    earlier = Window.partitionBy("_source").orderBy(turn(last)).rowsBetween(Window.unboundedPreceding, -1)
    schedule = sizes.join(plan, "_source").withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    extra = F.col("_before") + F.col("_n") / 2 < (F.col("_epochs") - last) * F.col("_total")
    schedule = schedule.select("_source", "_part", "_epochs", (last + F.when(extra, 1).otherwise(0)).cast("int").alias("_uses"))

    carried = [c for c in documents.columns if c not in ("epoch", "block", "place")]
    used = documents.select(*carried).withColumn("_source", source).withColumn("_part", part)
    used = used.join(F.broadcast(schedule) if len(totals) * blocks <= 500_000 else schedule, ["_source", "_part"])
    used = used.where("_uses > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_uses") - 1)))
    spot = (F.col("epoch") + turn(F.col("epoch")) / blocks) / F.col("_epochs")
    return used.select(
        *carried, "epoch", F.least(F.floor(spot * blocks), F.lit(blocks - 1)).cast("int").alias("block"),
        F.xxhash64(F.lit(seed), "epoch", "doc_id", "text").alias("place"),
    )
