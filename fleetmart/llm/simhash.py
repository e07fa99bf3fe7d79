"""Near duplicates by SimHash fingerprints, found with Golay-code fuzzy hashing.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
text's word shingles.  Texts link when their fingerprints differ in at most four
bits.  Linked fingerprints meet under a common key, made of two parts:

* Four differing bits leave at least one of five blocks of the fingerprint equal:
  that block's bits are the exact part.
* The other 51 bits or more hold two segments of 23 bits, one of which has at most two
  differing bits.  The perfect Golay code of that length decodes a segment to the
  codewords at most four bits away, one or six of them; segments that differ in
  up to two bits have such a codeword in common.  Its index is the fuzzy part.

So every fingerprint has at most 60 keys, and fingerprints that share one are
compared, block by block under crowded keys.  Equal fingerprints count once.  A
comparison returns one link per fingerprint, which together connect the same ones as
all links would, so large groups cost few rows.

Defined results: a null text or one without words has fingerprint zero and links
like any other; one with fewer words than a shingle has its whole word sequence as
its only shingle; rows that repeat an id are separate texts; columns other than
``doc_id`` and ``text`` play no part; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetmart.llm.staging import stage
from fleetmart.llm.tokens import SPACES, token_slices
from fleetmart.operators.graph import connected_components

SEED = 42
DISTANCE = 4
#: Widths of the five blocks, from the lowest bit up.
BLOCKS = (13, 13, 13, 13, 12)
SEGMENT = 23
GENERATOR = 0b110001110101  # of the binary Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
#: Keys of more fingerprints are compared in blocks of up to ``BLOCK``.
CROWD, BLOCK = 32, 1024


# ------------------------------------------------------------ fingerprints


def fingerprints_of(column: pa.Array, width: int) -> np.ndarray:
    """The fingerprint of every text of an Arrow column, as unsigned integers."""
    out = np.zeros(len(column), np.uint64)
    for words in token_slices(column, SPACES, spaced=True):
        first = np.searchsorted(words.text, np.arange(words.stop - words.start + 1))
        n_words = np.diff(first)
        n = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
        if not n.sum():
            continue
        row = np.cumsum(n) - n
        start = np.repeat(first[:-1] - row, n) + np.arange(n.sum())
        end = np.minimum(start + width, np.repeat(first[1:], n)) - 1
        data = words.data.tobytes()
        hashes = np.array([xxh64_intdigest(data[a:b], SEED) for a, b in zip(words.begin[start].tolist(), words.end[end].tolist())], np.uint64)
        filled = np.flatnonzero(n)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, row[filled], axis=0, dtype=np.int64)
        major = np.packbits(ones * 2 > n[filled, None], axis=1)
        out[words.start + filled] = major.view(">u8").ravel()
    return out


def fingerprints(documents: DataFrame, width: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = fingerprints_of(batch.column("text"), width).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks)], ["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(documents.dtypes)['doc_id']}, fingerprint long")


# ------------------------------------------------------------ keys


def syndromes(segments: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit segments on division by the generator polynomial."""
    rest = segments.astype(np.int64)
    for bit in range(SEGMENT - 1, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GENERATOR << (bit - 11))
    return rest


@lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """For each syndrome the error patterns of up to four bits that lead from a
    segment to a codeword: six in a row, or one repeated."""
    patterns = np.array([sum(1 << b for b in bits) for weight in range(5) for bits in combinations(range(SEGMENT), weight)])
    found = syndromes(patterns)
    order = np.argsort(found, kind="stable")
    first = np.searchsorted(found[order], np.arange(2049))
    spread = np.arange(6)[None, :] % np.diff(first)[:, None]
    return patterns[order][first[:-1, None] + spread]


def codeword_indices(segments: np.ndarray) -> np.ndarray:
    """One row of six codeword indices per segment, repeated where it has only one."""
    return (segments[:, None].astype(np.int64) ^ _errors()[syndromes(segments)]) >> 11


def fuzzy_keys(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the fingerprints ``marks``: the place of each key's fingerprint, and the keys."""
    places, keys = [], []
    shift = 0
    for table, width in enumerate(BLOCKS):
        exact = (marks >> np.uint64(shift)) & np.uint64((1 << width) - 1)
        rest = (marks & np.uint64((1 << shift) - 1)) | ((marks >> np.uint64(shift + width)) << np.uint64(shift) if shift + width < 64 else np.uint64(0))
        for half in range(2):
            segment = (rest >> np.uint64(half * SEGMENT)) & np.uint64((1 << SEGMENT) - 1)
            fuzzy = codeword_indices(segment)
            several = fuzzy[:, 1] != fuzzy[:, 0]
            head = ((table * 2 + half) << 25) | (exact.astype(np.int64) << 12)
            for k in range(6):
                chosen = np.flatnonzero(several) if k else np.arange(len(marks))
                places.append(chosen)
                keys.append(head[chosen] | fuzzy[chosen, k])
        shift += width
    return np.concatenate(places), np.concatenate(keys)


def _keyed(nodes: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column(0).to_numpy()
            places, keys = fuzzy_keys(marks.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(marks[places])], ["key", "node"])

    return nodes.select("fingerprint").mapInArrow(run, "key int, node long")


# ------------------------------------------------------------ links


def _forest(marks: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Links that connect the same of the distinct ``marks`` as those between the places
    ``a`` and ``b``: from each one to the smallest that it reaches."""
    label = np.arange(len(marks))
    while True:
        low, new = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            linked = label != np.arange(len(marks))
            return pa.table({"a": marks[linked], "b": marks[label[linked]]})
        label = new


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= DISTANCE


def _links_under_keys(few: DataFrame) -> DataFrame:
    """Links among the fingerprints of keys that few share.  A task compares the
    neighbours in key order, a batch at a time."""
    def compare(keys: np.ndarray, nodes: np.ndarray) -> pa.Table:
        marks, place = np.unique(nodes, return_inverse=True)
        a, b = [place[:0]], [place[:0]]
        for step in range(1, len(keys)):
            same = keys[step:] == keys[:-step]
            if not same.any():
                break
            near = np.flatnonzero(same & _near(nodes[step:], nodes[:-step]))
            a.append(place[near])
            b.append(place[near + step])
        return _forest(marks, np.concatenate(a), np.concatenate(b))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, nodes = np.empty(0, np.int32), np.empty(0, np.int64)
        for batch in batches:
            keys, nodes = np.append(keys, batch.column("key").to_numpy()), np.append(nodes, batch.column("node").to_numpy())
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            yield from compare(keys[:whole], nodes[:whole]).to_batches()
            keys, nodes = keys[whole:], nodes[whole:]
        yield from compare(keys, nodes).to_batches()

    return few.select("key", "node").repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def _links_in_crowds(crowded: DataFrame) -> DataFrame:
    """Links among the fingerprints of crowded keys, block against block."""
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = crowded.select("key", "node", (F.floor(F.col("count") / BLOCK) + 1).cast("int").alias("blocks")).withColumn("own", own)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = dealt.select("key", "node", "own", other.alias("other")).select(
        "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node")

    def compare(table: pa.Table) -> pa.Table:
        marks = np.sort(table.column("node").to_numpy())
        return _forest(marks, *np.nonzero(_near(marks[:, None], marks[None, :])))

    return pairs.groupBy("key", "low", "high").applyInArrow(compare, "a long, b long")


def linked_fingerprints(nodes: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all distinct fingerprints with few enough differing bits."""
    keyed = stage(_keyed(nodes), "simhash-keys")
    crowds = keyed.groupBy("key").count().where("count > 1")
    met = stage(keyed.join(crowds, "key"), "simhash-met")
    links = _links_under_keys(met.where(F.col("count") <= CROWD)).union(_links_in_crowds(met.where(F.col("count") > CROWD)))
    return stage(links.distinct(), "simhash-links")


def simhash_groups(documents: DataFrame, width: int = 4) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``fingerprint`` as 16 hexadecimal digits and
    ``component_id``, the smallest id that links reach, its own included."""
    marked = stage(fingerprints(documents, width), "simhash-fingerprints")
    nodes = stage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-nodes")
    groups = connected_components(linked_fingerprints(nodes), "a", "b").withColumnRenamed("node", "fingerprint")
    placed = nodes.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    smallest = placed.groupBy("group").agg(F.min("first").alias("component_id"))
    named = placed.select("fingerprint", "group").join(smallest, "group").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
