"""How far the sources of each language differ in the words they use.

For every language, the terms that enough of its documents hold form a vocabulary.
Each source gives each of them a share of its text, in billionths and smoothed by
one.  Two figures come of it: the chi-square distance of a source from every other
one, and the terms that set a source apart from the whole language.

The vocabulary is a set of minimal acyclic transducers, one for each stretch of the
sorted terms.  All text is streamed through them a second time to count the terms,
and the places they give terms in sorted order stand for the terms from there on: in
counts, in dealing terms to tasks, and to break ties.  The executors hold up to
``PASS_BYTES`` of transducers at once; a larger vocabulary takes several passes over the text.

Defined results: null text, language or source count as empty ones; a source
without terms is compared like any other; a language that keeps no term has distances
of zero; repeated rows count each time; other columns play no part; an empty
table gives an empty result.  All arithmetic is in integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.llm.staging import stage
from fleetmart.llm.text import text_of
from fleetmart.llm.tokens import NOT_ALPHA, token_slices
from fleetmart.llm.transducer import Transducer, build

#: Terms of one transducer.
STRETCH = 200_000
PASS_BYTES = 128 << 20
#: Counts that a task gathers before it hands them on.
GATHERED = 1 << 23
#: Terms and shares that one comparison of sources takes at once.
TERMS, SHARES = 4096, 1 << 21
BILLION = 1_000_000_000


# ------------------------------------------------------------ vocabulary


def document_frequencies(documents: DataFrame) -> DataFrame:
    """``lang``, ``term`` and ``docs``: how many documents of the language hold the term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            codes = langs.indices.to_numpy()
            for words in token_slices(batch.column("text"), NOT_ALPHA):
                terms = words.strings().dictionary_encode()
                n = max(len(terms.dictionary), 1)
                held = np.unique(words.text * n + terms.indices.to_numpy())
                pairs, docs = np.unique(codes[words.start + held // n].astype(np.int64) * n + held % n, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(pairs // n)), terms.dictionary.take(pa.array(pairs % n)), pa.array(docs)],
                    ["lang", "term", "docs"])

    counts = documents.select("lang", "text").mapInArrow(run, "lang string, term string, docs long")
    return counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"))


def build_vocabulary(terms: DataFrame) -> DataFrame:
    """One row per stretch of the sorted ``term`` values of each ``lang``: its transducer
    and its first term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(lang: str, words: list[bytes]) -> pa.RecordBatch:
            made = build(words)
            return pa.RecordBatch.from_pylist([{
                "lang": lang, "first": words[0], "size": made.size, "nbytes": made.nbytes,
                "base": made.base.tobytes(), "final": made.final.tobytes(), "arcs": made.arcs.tobytes()}])

        lang, words = None, []
        for batch in batches:
            for new, term in zip(batch.column("lang").to_pylist(), batch.column("term").cast(pa.binary()).to_pylist()):
                if words and (new != lang or len(words) == STRETCH):
                    yield row(lang, words)
                    words = []
                lang = new
                words.append(term)
        if words:
            yield row(lang, words)

    n = terms.count() // STRETCH + 1
    ordered = terms.select("lang", "term").repartitionByRange(n, "lang", "term").sortWithinPartitions("lang", "term")
    return stage(ordered.mapInArrow(run, "lang string, first binary, size long, nbytes long, base binary, final binary, arcs binary"), "vocabulary")


Held = dict[str, list[tuple[int, Transducer]]]


def load_vocabulary(vocabulary: DataFrame) -> Iterator[Held]:
    """The transducers of each language with the place of their first term, in loads
    of up to ``PASS_BYTES``."""
    stretches = sorted(vocabulary.select("lang", "first", "size", "nbytes").collect(), key=lambda r: (r.lang, bytes(r.first)))
    loads, used, offset, lang = [], PASS_BYTES, 0, None
    for r in stretches:
        offset = offset if r.lang == lang else 0
        if used + r.nbytes > PASS_BYTES:
            loads.append({})
            used = 0
        loads[-1][r.lang, bytes(r.first)] = offset
        lang, offset, used = r.lang, offset + r.size, used + r.nbytes
    for load in loads or [{}]:
        wanted = F.lit(False)
        for lang in {lang for lang, _ in load}:
            firsts = [first for name, first in load if name == lang]
            wanted |= (F.col("lang") == lang) & F.col("first").between(min(firsts), max(firsts))
        held: Held = {}
        for r in vocabulary.where(wanted).toArrow().to_pylist():
            arrays = (np.frombuffer(r["base"], np.int32), np.frombuffer(r["final"], bool), np.frombuffer(r["arcs"], np.int32).reshape(-1, 3))
            held.setdefault(r["lang"], []).append((load[r["lang"], r["first"]], Transducer(r["size"], *arrays)))
        yield held


def _for_each_load(vocabulary: DataFrame, step: Callable[[Broadcast], DataFrame], name: str) -> DataFrame:
    """The stored results of ``step`` for one load of the vocabulary after the other."""
    out = None
    for held in load_vocabulary(vocabulary):
        shared = vocabulary.sparkSession.sparkContext.broadcast(held)
        done = stage(step(shared), name)
        shared.destroy()
        out = done if out is None else out.union(done)
    return out


def recount(documents: DataFrame, shared: Broadcast) -> DataFrame:
    """``source_key``, ``ordinal`` and ``n``: occurrences of each held term in each source,
    counted by streaming the texts through the transducers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(keys: pa.Array, found: list[np.ndarray]) -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(found), return_counts=True)
            return pa.RecordBatch.from_arrays(
                [keys.take(pa.array(pairs >> 40)), pa.array(pairs & ((1 << 40) - 1)), pa.array(n)], ["source_key", "ordinal", "n"])

        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            keys = batch.column("source_key").dictionary_encode()
            lang_of, key_of = langs.indices.to_numpy(), keys.indices.to_numpy().astype(np.int64)
            found, size = [], 0
            for words in token_slices(batch.column("text"), NOT_ALPHA):
                spoken = lang_of[words.start + words.text]
                for code, lang in enumerate(langs.dictionary.to_pylist()):
                    here = np.flatnonzero(spoken == code)
                    for offset, transducer in shared.value.get(lang, []) if len(here) else []:
                        ordinals = transducer.ordinals(words.data, words.begin[here], words.end[here])
                        known = ordinals >= 0
                        found.append(key_of[words.start + words.text[here[known]]] << 40 | ordinals[known] + offset)
                        size += len(found[-1])
                if size > GATHERED:
                    yield counted(keys.dictionary, found)
                    found, size = [], 0
            if size:
                yield counted(keys.dictionary, found)

    return documents.select("lang", "source_key", "text").mapInArrow(run, "source_key long, ordinal long, n long")


# ------------------------------------------------------------ shares and distances


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + 1000000000 * (counts + 1) // total``, by long division in thousands, which
    does not overflow."""
    out, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        out = out * 1000 + rest * 1000 // total
        rest = rest * 1000 % total
    return out + 1


def _compare(top: int):
    """Compares the sources of a language on some of its terms."""
    def run(counts: pa.Table, sources: pa.Table) -> pa.Table:
        keys = sources.column("source_key").to_numpy()
        order = np.argsort(keys)
        keys = keys[order]
        total, lang_total = sources.column("total").to_numpy()[order], sources.column("lang_total").to_numpy()
        low, width = sources.column("low")[0].as_py(), sources.column("width")[0].as_py()
        n = np.zeros((len(keys), width), np.int64)
        n[np.searchsorted(keys, counts.column("source_key").to_numpy()), counts.column("ordinal").to_numpy() - low] = counts.column("n").to_numpy()
        p = shares(n, total[:, None])
        q = shares(n.sum(axis=0), lang_total[0])
        out = []
        for i, key in enumerate(keys):
            apart = ((p - p[i]) ** 2 // p).sum(axis=1)
            out.append((np.full(len(keys), key), keys, np.full(len(keys), -1), apart))
            over = np.flatnonzero((n[i] > 0) & (p[i] > q))
            value = (p[i, over] - q[over]) ** 2 // q[over]
            best = np.lexsort((over, -value))[:top]
            out.append((np.full(len(best), key), np.full(len(best), key), over[best] + low, value[best]))
        return pa.table(dict(zip(["source_key", "other_key", "ordinal", "value"], map(np.concatenate, zip(*out)))))

    return run


def source_divergence(documents: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """Rows ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Part ``pair``: ``item`` is another source of the language and ``value`` the distance
    from it.  Part ``term``: ``item`` is one of the ``top`` terms that the source uses more
    than the language does, and ``value`` its share of the distance.  ``rank`` counts from
    the greatest value, equal ones by item.
    """
    named = documents.select(text_of("lang").alias("lang"), text_of("source").alias("source"), "text")
    named = named.withColumn("source_key", F.xxhash64("lang", "source"))
    terms = stage(document_frequencies(named).where(F.col("docs") >= min_docs), "terms")
    vocabulary = build_vocabulary(terms)

    counts = _for_each_load(
        vocabulary, lambda shared: recount(named, shared).groupBy("source_key", "ordinal").agg(F.sum("n").alias("n")), "term-counts")

    sizes = vocabulary.groupBy("lang").agg(F.sum("size").alias("terms"))
    per_lang = Window.partitionBy("lang")
    sources = stage(
        named.groupBy("source_key").agg(F.first("lang").alias("lang"), F.first("source").alias("source"))
        .join(counts.groupBy("source_key").agg(F.sum("n").alias("words")), "source_key", "left")
        .join(sizes, "lang", "left").fillna(0, ["words", "terms"])
        .select("source_key", "lang", "source", "terms", (F.col("words") + F.col("terms")).alias("total"),
                (F.sum("words").over(per_lang) + F.col("terms")).alias("lang_total"),
                F.least(F.lit(TERMS), F.greatest(F.lit(1), F.floor(SHARES / F.count("*").over(per_lang)))).alias("step")),
        "sources")

    blocks = F.explode(F.sequence(F.lit(0), F.floor((F.col("terms") - 1) / F.col("step"))))
    low = F.col("block") * F.col("step")
    framed = sources.where("terms > 0").select("lang", "source_key", "terms", "total", "lang_total", "step", blocks.alias("block")).select(
        "lang", "block", "source_key", "total", "lang_total", low.alias("low"), F.least("step", F.col("terms") - low).alias("width"))
    placed = counts.join(sources.select("source_key", "lang", "step"), "source_key").select(
        F.col("lang").alias("lang"), F.floor(F.col("ordinal") / F.col("step")).alias("block"), "source_key", "ordinal", "n")
    compared = stage(
        placed.groupBy("lang", "block").cogroup(framed.groupBy("lang", "block")).applyInArrow(
            _compare(top), "source_key long, other_key long, ordinal long, value long"), "compared")

    names = sources.select("source_key", "lang", "source")
    apart = compared.where("ordinal < 0").groupBy("source_key", "other_key").agg(F.sum("value").alias("value"))
    others = names.select(F.col("source_key").alias("other_key"), "lang", F.col("source").alias("item"))
    ranked = lambda tie: F.row_number().over(Window.partitionBy("source_key").orderBy(F.desc("value"), tie)).alias("rank")
    pairs = names.join(others, "lang").where("source_key != other_key").join(apart, ["source_key", "other_key"], "left").fillna(0, ["value"])
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", ranked("item"))

    telling = compared.where("ordinal >= 0").select("source_key", "ordinal", "value", ranked("ordinal")).where(F.col("rank") <= top)
    telling = stage(telling.join(names, "source_key").select("lang", "source", "ordinal", "value", "rank"), "telling-terms")
    return pairs.union(_for_each_load(vocabulary, lambda shared: _spelled(telling, shared), "spelled-terms"))


def _spelled(telling: DataFrame, shared: Broadcast) -> DataFrame:
    """The rows whose terms are in the broadcast vocabulary, with the terms as ``item``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                ordinal = row.pop("ordinal")
                for offset, transducer in shared.value.get(row["lang"], []):
                    if 0 <= ordinal - offset < transducer.size:
                        rows.append(row | {"part": "term", "item": transducer.word(ordinal - offset).decode()})
            kinds = dict(lang=pa.string(), source=pa.string(), part=pa.string(), item=pa.string(), value=pa.int64(), rank=pa.int32())
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds))

    return telling.mapInArrow(run, "lang string, source string, part string, item string, value long, rank int")
