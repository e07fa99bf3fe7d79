"""Benchmark decontamination with a distributed positional inverted index.

The index holds, for every word that the phrases use, its positions in every
document.  A phrase is looked up from its rarest words: their posting lists,
shifted by the words' offsets in the phrase, are intersected on (document,
start), and the few starts that survive are checked word by word.  Proximity
search intersects unshifted lists inside blocks of neighbouring positions.

Documents are told apart by a row number that the index assigns, so repeated or
null ids are harmless.  Defined results: a null or empty text has no words and
matches nothing; a phrase without words is ignored; equal phrases under several
ids are all reported; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.staging import stage
from fleetmart.llm.text import plain_words, text_of

#: Word lists up to this many entries are sent to every executor; longer ones are joined by shuffle.
MAX_BROADCAST_ROWS = 500_000

END = ""


def _small(frame: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``frame`` marked for broadcast when it was counted to be small enough."""
    return F.broadcast(frame) if frame.limit(limit + 1).count() <= limit else frame


def phrase_windows(items: DataFrame, id_column: str = "item_id", length: int = 10) -> DataFrame:
    """Distinct windows of ``length`` consecutive words with the ids that hold them.

    An item with fewer words is one window.  Columns: ``window`` (number),
    ``terms``, ``items``.
    """
    split = items.select(F.col(id_column).cast("string").alias("item"), plain_words(text_of("text")).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (length - 1), F.lit(1)))
    windows = split.where(F.size("w") > 0).select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, length))).alias("terms"))
    return windows.groupBy("terms").agg(F.collect_set("item").alias("items")).select(
        F.xxhash64("terms").alias("window"), "terms", "items"
    )


def build_index(documents: DataFrame, terms: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Positions of ``terms`` (column ``term``) in every document, stored as a table.

    Columns: ``row`` (number of the document's row), ``id``, ``term`` (hash),
    ``position`` from 0.  Each document also has one end mark, the empty term,
    whose position is the document's number of words.
    """
    marked = terms.select("term").union(terms.sparkSession.createDataFrame([(END,)], "term string")).distinct()
    wanted = stage(marked.select(F.xxhash64("term").alias("term")), "terms")
    numbered = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("id"),
        F.concat(plain_words(text_of("text")), F.array(F.lit(END))).alias("words"),
    )
    rows = numbered.select("row", "id", F.posexplode("words").alias("position", "word"))
    postings = rows.withColumn("term", F.xxhash64("word")).join(_small(wanted), "term").select("row", "id", "term", "position")
    return stage(postings, "postings")


def find_phrases(index: DataFrame, windows: DataFrame) -> DataFrame:
    """Every occurrence of every window: ``row``, ``start``, ``length``, ``window``."""
    frequency = index.groupBy("term").agg(F.count("*").alias("postings"))
    places = windows.select("window", F.size("terms").alias("length"), F.posexplode("terms").alias("offset", "word"))
    places = places.select("window", "length", "offset", F.xxhash64("word").alias("term")).join(frequency, "term")
    # A window with a word that occurs nowhere cannot occur.
    ranked = places.groupBy("window", "length").agg(
        F.array_sort(F.collect_list(F.struct("postings", "offset", "term"))).alias("by_rarity")
    ).where(F.size("by_rarity") == F.col("length"))
    ranked = stage(ranked, "ranked-terms")

    def starts(rank: int) -> DataFrame:
        """Where each window would start, by the postings of its word of that rarity."""
        anchors = ranked.select("window", "length", F.get("by_rarity", F.lit(rank)).alias("a")).where("a IS NOT NULL")
        anchors = _small(anchors.select("window", "length", F.col("a.term").alias("term"), F.col("a.offset").alias("offset")))
        return index.where(F.col("term") != F.xxhash64(F.lit(END))).join(anchors, "term").select(
            "row", "window", (F.col("position") - F.col("offset")).alias("start"), "length"
        ).where("start >= 0")

    rarest = starts(0)
    both = rarest.join(starts(1).drop("length"), ["row", "window", "start"])
    candidates = stage(both.union(rarest.where("length = 1")), "candidates")
    return _check_all_words(index, candidates, ranked)


def _check_all_words(index: DataFrame, candidates: DataFrame, ranked: DataFrame) -> DataFrame:
    """Candidates whose remaining words stand in their places too."""
    rest = ranked.select("window", F.explode(F.slice("by_rarity", 3, 1_000_000)).alias("x"))
    rest = _small(rest.select("window", "x.term", "x.offset"))
    wanted = candidates.join(rest, "window").select("row", (F.col("start") + F.col("offset")).alias("position"), "term", "window", "start", "length")
    rows = _small(candidates.select("row").distinct())
    here = index.join(rows, "row", "left_semi").select("row", "position", "term")
    met = wanted.join(here, ["row", "position", "term"]).groupBy("row", "window", "start", "length").count()
    long = met.where(F.col("count") == F.col("length") - 2).drop("count")
    return long.unionByName(candidates.where("length <= 2"))


def find_near(index: DataFrame, windows: DataFrame, within: int) -> DataFrame:
    """Places where all distinct words of a window stand, in any order, at most
    ``within`` positions from its rarest word: ``row``, ``window``, ``position``."""
    frequency = index.groupBy("term").agg(F.count("*").alias("postings"))
    words = windows.select("window", F.explode(F.array_distinct("terms")).alias("word"))
    words = words.select("window", F.xxhash64("word").alias("term")).join(frequency, "term", "left")
    ranked = words.groupBy("window").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("postings", F.lit(0)).alias("postings"), "term"))).alias("t"))
    anchors = _small(ranked.select("window", F.col("t")[0]["term"].alias("term"), F.size("t").alias("wanted")))
    others = _small(ranked.select("window", F.explode(F.slice("t", 2, 1_000_000)).alias("x")).select("window", "x.term"))
    block = lambda position: F.floor(position / within)
    found = index.where(F.col("term") != F.xxhash64(F.lit(END))).join(anchors, "term").select(
        "row", "window", "wanted", F.col("position").alias("at")
    )
    spread = found.withColumn("block", F.explode(F.array(block(F.col("at")) - 1, block(F.col("at")), block(F.col("at")) + 1)))
    near = index.join(others, "term").select("row", "window", "term", "position", block(F.col("position")).alias("block"))
    met = spread.join(near, ["row", "window", "block"]).where(F.abs(F.col("position") - F.col("at")) <= within)
    full = met.groupBy("row", "window", "at", "wanted").agg(F.count_distinct("term").alias("n")).where("n = wanted - 1")
    return full.select("row", "window", F.col("at").alias("position")).unionByName(
        found.where("wanted = 1").select("row", "window", F.col("at").alias("position"))
    )


def contamination(documents: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of an item's window), ``items`` (sorted ids of items with
    occurring windows) and ``contaminated``."""
    windows = stage(phrase_windows(items, length=length), "windows")
    index = build_index(documents, windows.select(F.explode("terms").alias("term")))
    hits = stage(find_phrases(index, windows), "occurrences")
    covered = hits.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("s"))
    covered = covered.select("row", F.expr("""
        aggregate(s, struct(0L AS n, 0 AS upto),
            (acc, x) -> struct(acc.n + greatest(0, x.start + x.length - greatest(acc.upto, x.start)) AS n,
                               greatest(acc.upto, x.start + x.length) AS upto),
            acc -> acc.n)""").alias("n_hit"))
    held = hits.select("row", "window").distinct().join(_small(windows.select("window", "items")), "window")
    held = held.select("row", F.explode("items").alias("item")).groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    rows = index.where(F.col("term") == F.xxhash64(F.lit(END)))
    return rows.join(covered.join(held, "row"), "row", "left").select(
        F.col("id").alias("doc_id"),
        F.col("position").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
