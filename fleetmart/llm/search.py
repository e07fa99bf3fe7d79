"""Ranked lexical search of many items at once, by a dual-tree search.

A document's score for an item sums, over the item's terms, a weight that falls
with the number of documents holding the term, times a saturating share of the
term in the document.  All of it is in integers.

Documents and items each form a hierarchy.  A node of documents holds, for every
term, the greatest share among its documents; a node of items holds the greatest
weight.  The product of two nodes bounds all scores between them, so when it stays
below the weakest tenth-best score of the items, the whole pair is left out.  The
result is the same as without leaving out any.

* One scan reduces each document to its length and the counts of the items' terms.
* A first search of one document in ``SEEDS`` gives every item a score that its tenth
  best document must reach.  It only lets the search of all documents leave out more.
* Each task then searches its own documents and returns the few best of each item.

Large sets of items are searched in parts of about ``PART_BYTES`` of text.

Defined results: a null text or one without terms is never found and counts for
nothing; equal scores are ranked by id, a null id last; rows that repeat an id are
separate documents or items; an item that shares no term with any document has no
rows; other columns play no part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.llm.staging import stage
from fleetmart.llm.tokens import NOT_ALNUM, token_slices

PART_BYTES = 4 << 20
SEEDS = 64
#: Children of a node, and documents under its lowest nodes.
FAN, LEAF = 8, 32
#: Documents that one hierarchy spans.
SPAN = 4096
#: Terms of the items that are searched together.
BLOCK_TERMS = 4096


@dataclass
class Items:
    """A part of the items: their ids, and where in ``terms`` the distinct terms of each begin."""

    ids: pa.Array
    first: np.ndarray
    terms: np.ndarray
    vocabulary: pa.Array


def read_items(items: pa.Table) -> Items:
    """Cut the items' texts into terms and number those."""
    owners, strings, offset = [], [], 0
    for words in token_slices(items.column("text"), NOT_ALNUM):
        owners.append(words.start + words.text)
        strings.append(words.strings())
    encoded = pa.chunked_array(strings, pa.string()).combine_chunks().dictionary_encode()
    vocabulary = encoded.dictionary
    n = max(len(vocabulary), 1)
    owner = np.concatenate(owners) if owners else np.empty(0, np.int64)
    pairs = np.unique(owner * n + encoded.indices.to_numpy())
    first = np.searchsorted(pairs, np.arange(len(items) + 1) * n)
    return Items(items.column("item_id").combine_chunks(), first, pairs % n, vocabulary)


def term_counts(documents: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Per document with terms: ``doc_id``, its number of terms ``n``, and how often it holds
    each of ``vocabulary``, as lists ``terms`` and ``counts``."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        size = max(len(vocabulary), 1)
        for batch in batches:
            for words in token_slices(batch.column("text"), NOT_ALNUM):
                texts = words.stop - words.start
                n = np.bincount(words.text, minlength=texts)
                encoded = words.strings().dictionary_encode()
                number = pc.fill_null(pc.index_in(encoded.dictionary, value_set=vocabulary), -1).to_numpy()
                term = number[encoded.indices.to_numpy()] if len(number) else np.empty(0, np.int32)
                known = term >= 0
                pairs, counts = np.unique(words.text[known] * size + term[known], return_counts=True)
                filled = np.flatnonzero(n)
                offsets = np.append(np.searchsorted(pairs, filled * size), len(pairs)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(words.start, texts).take(pa.array(filled)), pa.array(n[filled]),
                    pa.ListArray.from_arrays(offsets, pa.array((pairs % size).astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32))),
                ], ["doc_id", "n", "terms", "counts"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n long, terms array<int>, counts array<int>")


# ------------------------------------------------------------ hierarchies


def _levels(lowest: np.ndarray) -> list[np.ndarray]:
    """Coordinate maxima of the lowest nodes, then of groups of ``FAN`` of those, up to one node."""
    levels = [lowest]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN), axis=0))
    return levels


def _item_order(items: Items, weights: np.ndarray) -> np.ndarray:
    """Items by their rarest terms, so that neighbours share some."""
    rarest = [tuple(sorted(items.terms[a:b], key=lambda t: (-weights[t], t))[:2]) for a, b in zip(items.first[:-1], items.first[1:])]
    return np.array(sorted((i for i in range(len(rarest)) if rarest[i]), key=lambda i: rarest[i]), np.int64)


class ItemTree:
    """Some items over their own terms: ``local`` gives a term's place here or -1."""

    def __init__(self, items: Items, members: np.ndarray, weights: np.ndarray):
        terms = np.unique(np.concatenate([items.terms[items.first[i]: items.first[i + 1]] for i in members]))
        self.members = members
        self.local = np.full(len(weights), -1, np.int32)
        self.local[terms] = np.arange(len(terms))
        single = np.zeros((len(members), len(terms)))
        for row, i in enumerate(members):
            held = items.terms[items.first[i]: items.first[i + 1]]
            single[row, self.local[held]] = weights[held]
        self.levels = _levels(single)


def item_trees(items: Items, weights: np.ndarray) -> list[ItemTree]:
    """The items in neighbouring groups of about ``BLOCK_TERMS`` terms, each a hierarchy."""
    trees, members, used = [], [], 0
    for i in _item_order(items, weights):
        size = items.first[i + 1] - items.first[i]
        if members and used + size > BLOCK_TERMS:
            trees.append(ItemTree(items, np.array(members), weights))
            members, used = [], 0
        members.append(i)
        used += size
    return trees + ([ItemTree(items, np.array(members), weights)] if members else [])


def search_span(tree: ItemTree, rows: np.ndarray, terms: np.ndarray, shares: np.ndarray, n_docs: int, least: np.ndarray, best: int
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each item of ``tree`` the documents that reach its score in ``least``, with their scores.

    ``rows``, ``terms`` and ``shares`` list the documents' terms, by document.  ``least`` rises
    to the ``best``-th highest score of each item on the way.
    """
    column = tree.local[terms]
    held = column >= 0
    rows, column, shares = rows[held], column[held], shares[held]
    if not len(rows):
        return
    lowest = np.zeros(((n_docs - 1) // LEAF + 1, tree.levels[0].shape[1]))
    np.maximum.at(lowest, (rows // LEAF, column), shares)
    levels = _levels(lowest)
    first = np.searchsorted(rows, np.arange(0, n_docs + LEAF, LEAF))
    # Both hierarchies are descended together; the shorter one stays at its lowest level.
    pending = [(len(tree.levels) - 1, 0, len(levels) - 1, np.array([0]))]
    while pending:
        item_level, node, doc_level, nodes = pending.pop()
        span = FAN ** item_level
        under = tree.members[node * span: (node + 1) * span]
        bound = levels[doc_level][nodes] @ tree.levels[item_level][node]
        nodes = nodes[bound >= least[under].min()]
        if not len(nodes):
            continue
        if doc_level:
            children = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
            below = (doc_level - 1, children[children < len(levels[doc_level - 1])])
        else:
            below = (0, nodes)
        if item_level:
            for child in range(node * FAN, min((node + 1) * FAN, len(tree.levels[item_level - 1]))):
                pending.append((item_level - 1, child, *below))
        elif doc_level:
            pending.append((0, node, *below))
        else:
            at = np.concatenate([np.arange(first[leaf], first[leaf + 1]) for leaf in nodes])
            scores = np.bincount(rows[at], tree.levels[0][node][column[at]] * shares[at], n_docs).astype(np.int64)
            item = tree.members[node]
            found = np.flatnonzero(scores >= least[item])
            if len(found) >= best:
                least[item] = max(least[item], np.partition(scores[found], -best)[-best])
                found = found[scores[found] >= least[item]]
            yield item, found, scores[found]


def _best(found: pa.Table, best: int) -> pa.Table:
    """The first ``best`` rows of each item, by score and id."""
    order = pc.sort_indices(found, [("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
    found = found.take(order)
    item = found.column("item").to_numpy()
    return found.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < best))


def search_part(counted: DataFrame, items: Items, weights: np.ndarray, least: np.ndarray, best: int) -> DataFrame:
    """``item`` (its number), ``doc_id`` and ``score`` of the best documents of each task,
    all of which reach ``least``."""
    shared = counted.sparkSession.sparkContext.broadcast((item_trees(items, weights), weights, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, weights, least = shared.value
        least = least.copy()
        kept = None
        for whole in batches:
            for start in range(0, len(whole), SPAN):
                batch = whole.slice(start, SPAN)
                size = pc.list_value_length(batch.column("terms")).to_numpy()
                terms = batch.column("terms").flatten().to_numpy()
                counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(batch)), size)
                shares = 1_000_000_000 * counts // (1000 * counts + 8 * batch.column("m").to_numpy()[row])
                # Neighbours in the hierarchy share their weightiest term.
                by_weight = np.lexsort((terms, weights[terms] * shares, row))
                ends = np.cumsum(size)
                chief = np.full(len(batch), -1)
                chief[size > 0] = terms[by_weight[ends[size > 0] - 1]]
                order = np.argsort(chief, kind="stable")
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                by_place = np.argsort(place[row], kind="stable")
                rows, terms, shares = place[row][by_place], terms[by_place], shares[by_place]
                parts = [] if kept is None else [kept]
                for tree in trees:
                    for item, found, scores in search_span(tree, rows, terms, shares, len(batch), least, best):
                        ids = batch.column("doc_id").take(pa.array(order[found]))
                        parts.append(pa.table({"item": np.full(len(found), item), "doc_id": ids, "score": scores}))
                if parts:
                    kept = _best(pa.concat_tables(parts), best)
                    item, score = kept.column("item").to_numpy(), kept.column("score").to_numpy()
                    full = np.flatnonzero(np.arange(len(item)) - np.searchsorted(item, item) == best - 1)
                    least[item[full]] = np.maximum(least[item[full]], score[full])
        if kept is not None:
            yield from kept.combine_chunks().to_batches()

    kind = dict(counted.dtypes)["doc_id"]
    return counted.select("doc_id", "m", "terms", "counts").mapInArrow(run, f"item long, doc_id {kind}, score long")


def _ranked(found: DataFrame, best: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def top_documents(documents: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``best`` documents of each item."""
    spark = documents.sparkSession
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    dealt = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    results = []
    for part in range(parts):
        wanted = read_items(items.where(dealt == part).select("item_id", "text").toArrow())
        counted = stage(term_counts(documents, wanted.vocabulary), "term-counts")
        n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        docs = np.zeros(len(wanted.vocabulary), np.int64)
        docs[held.column("term").to_numpy()] = held.column("count").to_numpy()
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in docs.tolist()], np.int64)

        length = F.expr(f"CAST(90 * n AS DECIMAL(20, 0)) * {n_docs} div {max(n_terms, 1)}")
        measured = counted.select("doc_id", (length + 10).cast("long").alias("m"), "terms", "counts")
        least = np.ones(len(wanted.ids), np.int64)
        seeds = search_part(measured.where(F.pmod(F.xxhash64("doc_id"), F.lit(SEEDS)) == 0), wanted, weights, least, best)
        weakest = _ranked(seeds, best).where(F.col("rank") == best).select("item", "score").toArrow()
        least[weakest.column("item").to_numpy()] = weakest.column("score").to_numpy()
        found = _ranked(search_part(measured, wanted, weights, least, best), best)

        names = spark.createDataFrame(pa.table({"item": np.arange(len(wanted.ids)), "item_id": wanted.ids}))
        results.append(found.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out
