"""Scoring texts with a hashed maximum-entropy language model.

Words form a tree of classes of about equal weight, sixteen to a node, which ends at
single words.  Words too rare for a leaf of their own share some leaves by hash.  The
chance of a word is the product of the choices on the way to its leaf:

* each choice follows a softmax over hashed features of the node: the word before, the
  two words before, and the word before last alone (a skip feature);
* a rare word also takes its own share of the leaf, from the counts of all words.

Training goes in rounds over separate parts of the texts.  Every task runs gradient
updates over its own texts, from the weights of the round before, and the results are
averaged, each weight by how often a task used it.  Scoring looks up frequent words in
a list of bounded size and joins the counts of all others.

Defined results: a null text is empty and consists of its end mark; equal texts get
equal scores; without training texts every word is unknown; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.arrays import mix, text_slices
from fleetmart.llm.staging import stage

CLASSES = 16
FEATURES = 1 << 16
LEVELS = 5  # CLASSES ** LEVELS exceeds FREQUENT, so every leaf has its own place
ROUNDS = 3
#: Words with a larger share of the tokens than one in so many are sent to every task.
FREQUENT = 1 << 17
END = np.uint64(0x5DEECE66D)
STEP_TOKENS = 1 << 15
SMOOTH = 0.1
LARGEST = np.float32(60)  # keeps the exponential of a sum of weights in range
#: A task trains on about so many tokens or more, as each sends all weights.
TASK_TOKENS = 1 << 21
#: Step of an update, and uses of a weight that its start counts for.
RATE, PRIOR = 4.0, 8.0
#: Weights travel in blocks, and partial sums meet in this many groups first.
BLOCKS, GROUPS = 16, 64


@dataclass(frozen=True)
class WordCounts:
    """``table``: ``word`` (hash) and ``n``; the rest summarises it."""

    table: DataFrame
    tokens: int
    words: int
    class_tokens: np.ndarray
    class_words: np.ndarray
    frequent: np.ndarray
    frequent_n: np.ndarray


def _tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(from, to, words, texts)`` with an end mark after each text's words."""
    for start, stop, words in text_slices(column):
        yield (start, stop, np.insert(words.hashes, words.first[1:], END),
               np.repeat(np.arange(stop - start), np.diff(words.first) + 1))


def _features(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Three feature codes for each token, from the words before it in its text."""
    one, two = np.zeros_like(words), np.zeros_like(words)
    one[1:] = np.where(texts[1:] == texts[:-1], words[:-1], 0)
    two[2:] = np.where(texts[2:] == texts[:-2], words[:-2], 0)
    return mix(np.stack([one + np.uint64(1), one * np.uint64(3) + two * np.uint64(5) + np.uint64(2), two + np.uint64(3)]))


@dataclass(frozen=True)
class WordTree:
    """``words``: sorted hashes of the words with a leaf of their own; the leaves of all others follow.
    Per leaf: ``depth``, and on each level the ``node`` and the ``choice`` made there.
    ``bias``: log share of each choice at each node; ``rare``: log10 weight of each shared leaf."""

    words: np.ndarray
    depth: np.ndarray
    node: np.ndarray
    choice: np.ndarray
    bias: np.ndarray
    rare: np.ndarray

    def leaves(self, words: np.ndarray) -> np.ndarray:
        shared = len(self.words) + (words % np.uint64(CLASSES)).astype(np.int64)
        if not len(self.words):
            return shared
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[place] == words, place, shared)

    def choices(self, leaves: np.ndarray, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """``(token, node, choice, features)`` of every choice on the way to ``leaves``, some at a time."""
        for at in range(0, len(leaves), STEP_TOKENS // 2):
            part = leaves[at: at + STEP_TOKENS // 2]
            depth = self.depth.take(part)
            first = np.cumsum(depth) - depth
            place = np.repeat(part * LEVELS - first, depth)
            place += np.arange(len(place))
            node = self.node.take(place)
            code = np.repeat(codes[:, at: at + len(part)], depth, axis=1)
            code += node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            code >>= np.uint64(48)
            yield np.repeat(np.arange(at, at + len(part)), depth), node, self.choice.take(place), code.view(np.int64)


def word_tree(counts: WordCounts) -> WordTree:
    """Leaves in order of their weight, placed on a line by the weight before them; the digits
    of a place are the choices that lead there."""
    group = (counts.frequent % np.uint64(CLASSES)).astype(np.int64)
    tokens = counts.class_tokens - np.bincount(group, counts.frequent_n, CLASSES)
    rare = tokens + SMOOTH * (counts.class_words - np.bincount(group, minlength=CLASSES) + 1)
    weight = np.concatenate([counts.frequent_n, np.maximum(rare, max(counts.tokens / FREQUENT, 1))])
    order = np.argsort(-weight, kind="stable")
    place = np.empty(len(weight), np.int64)
    place[order] = (np.cumsum(weight[order]) - weight[order]) / weight.sum() * CLASSES**LEVELS
    depth, node, choice = np.ones(len(weight), np.int64), np.zeros((len(weight), LEVELS), np.int32), np.zeros((len(weight), LEVELS), np.int8)
    biases, nodes = [], 0
    inside = np.ones(len(weight), bool)  # leaves that the levels so far do not tell apart
    for level in range(LEVELS):
        prefix, digit = np.divmod(place[inside] // CLASSES ** (LEVELS - 1 - level), CLASSES)
        _, own = np.unique(prefix, return_inverse=True)
        share = np.bincount(own * CLASSES + digit, weight[inside], (own.max(initial=-1) + 1) * CLASSES).reshape(-1, CLASSES)
        with np.errstate(divide="ignore"):
            biases.append(np.log(share / share.sum(axis=1, keepdims=True)))
        node[inside, level], choice[inside, level], depth[inside] = nodes + own, digit, level + 1
        nodes += len(share)
        _, cell, size = np.unique(prefix * CLASSES + digit, return_inverse=True, return_counts=True)
        inside[inside] = size[cell] > 1
    return WordTree(counts.frequent, depth, node, choice, np.concatenate(biases).astype(np.float32), np.log10(rare))


def _class_weights(weights: np.ndarray, bias: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unscaled weight of every class for each choice, and their sums."""
    logits = weights.take(features[0], axis=0)
    logits += weights.take(features[1], axis=0)
    logits += weights.take(features[2], axis=0)
    logits += bias
    np.minimum(logits, LARGEST, out=logits)
    np.exp(logits, out=logits)
    return logits, logits @ np.ones(CLASSES, np.float32)


def count_words(texts: DataFrame) -> WordCounts:
    """Counts of every word of all ``texts``, end marks included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [words for _, _, words, _ in _tokens(batch.column(0))]
            values, n = np.unique(np.concatenate(found) if found else np.empty(0, np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])

    table = stage(texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    of_class = (F.col("word").bitwiseAND(CLASSES - 1)).alias("c")
    tokens, words = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in table.groupBy(of_class).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        tokens[row["c"]], words[row["c"]] = row["n"], row["v"]
    often = table.where(F.col("n") * FREQUENT > int(tokens.sum())).toArrow()  # fewer than FREQUENT rows
    keys = often.column("word").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return WordCounts(table, int(tokens.sum()), int(words.sum()), tokens, words, keys[order], often.column("n").to_numpy()[order])


def _learn(weights: np.ndarray, uses: np.ndarray, tree: WordTree, words: np.ndarray, texts: np.ndarray) -> None:
    """Update ``weights`` and how often each row was used with the tokens of some texts."""
    for _, node, choice, features in tree.choices(tree.leaves(words), _features(words, texts)):
        miss, total = _class_weights(weights, tree.bias.take(node, axis=0), features)
        miss *= (-1 / total)[:, None]
        miss[np.arange(len(miss)), choice] += 1
        times = np.bincount(features.ravel(), minlength=FEATURES)
        used = np.flatnonzero(times)
        row = np.cumsum(times > 0) - 1
        uses[used] += times[used]
        # Two floats are added at a time, as one complex number.  The view also gives the amounts numpy's own
        # dtype: weights sent to a task bring another one, which makes add.at fifteen times slower.
        change = np.zeros(len(used) * CLASSES // 2, np.complex64)
        cells = np.arange(len(change)).reshape(len(used), -1)
        amounts = miss.ravel().view(np.complex64)
        for kind in features:
            np.add.at(change, cells.take(row.take(kind), axis=0).ravel(), amounts)
        steps = change.view(np.float32).reshape(-1, CLASSES) * (RATE / (uses[used] + PRIOR))[:, None]
        weights[used] = weights.take(used, axis=0) + steps


def train_weights(texts: DataFrame, counts: WordCounts) -> np.ndarray:
    """Gradient updates over all ``texts`` in :data:`ROUNDS` parts; each part starts from the
    average that the one before left."""
    tree = word_tree(counts)
    weights, uses = np.zeros((FEATURES, CLASSES), np.float32), np.zeros(FEATURES, np.float32)
    part = F.pmod(F.xxhash64("text"), F.lit(ROUNDS))
    texts = texts.coalesce(1 + counts.tokens // TASK_TOKENS)
    for turn in range(ROUNDS):
        weights, uses = _train_round(texts.where(part == turn), tree, weights, uses)
    return weights


def _train_round(texts: DataFrame, tree: WordTree, weights: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shared = texts.sparkSession.sparkContext.broadcast((tree, weights, uses))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, weights, before = shared.value
        weights, uses, seen = weights.copy(), before.copy(), 0
        for batch in batches:
            for _, _, words, texts in _tokens(batch.column(0)):
                _learn(weights, uses, tree, words, texts)
                seen += len(words)
        if seen:
            new = (uses - before)[:, None]
            blocks = np.concatenate([weights * new, new], axis=1).reshape(BLOCKS, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(BLOCKS), pa.int32()), pa.array([seen % GROUPS] * BLOCKS, pa.int32()),
                 pa.array([1] * BLOCKS, pa.int64()), pa.array([b.tobytes() for b in blocks], pa.binary())],
                ["block", "part", "tasks", "weights"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.float32) for x in table.column("weights"))
        return pa.table({"block": table.column("block")[:1], "part": pa.array([0], pa.int32()),
                         "tasks": [sum(table.column("tasks").to_pylist())], "weights": pa.array([total.tobytes()], pa.binary())})

    schema = "block int, part int, tasks long, weights binary"
    sums = texts.select("text").mapInArrow(train, schema)
    sums = sums.groupBy("block", "part").applyInArrow(add, schema).groupBy("block").applyInArrow(add, schema)
    rows = sorted(sums.collect(), key=lambda row: row["block"])  # BLOCKS rows, a few megabytes together
    if not rows:
        return weights, uses
    total = np.concatenate([np.frombuffer(r["weights"], np.float32) for r in rows]).reshape(FEATURES, CLASSES + 1)
    used = total[:, CLASSES:]
    return np.where(used > 0, total[:, :CLASSES] / np.maximum(used, 1), weights), uses + used[:, 0] / rows[0]["tasks"]


def score_texts(documents: DataFrame, counts: WordCounts, weights: np.ndarray) -> DataFrame:
    """``documents`` without ``text``, with ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` (log10 chance by word counts alone) and
    ``score`` (log10 chance by the model)."""
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    carried = [c for c in documents.columns if c not in ("text", *added)]
    shared = documents.sparkSession.sparkContext.broadcast((weights, word_tree(counts), np.log10(counts.frequent_n + SMOOTH)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, tree, frequent_log = shared.value
        for batch in batches:
            size = len(batch)
            tokens, known = np.zeros(size, np.int64), np.zeros(size, np.int64)
            common, context = np.zeros(size), np.zeros(size)
            rare, held = [], np.zeros(size, np.int64)
            for start, stop, words, texts in _tokens(batch.column("text")):
                n, rows = stop - start, slice(start, stop)
                leaves = tree.leaves(words)
                odds = np.zeros(len(words))
                for token, node, choice, features in tree.choices(leaves, _features(words, texts)):
                    weight, total = _class_weights(weights, tree.bias.take(node, axis=0), features)
                    chosen = np.log(weight[np.arange(len(token)), choice] / total)
                    odds[token[0]: token[-1] + 1] = np.bincount(token - token[0], chosen)
                odds /= np.log(10)
                hit = leaves < len(tree.words)
                odds[~hit] -= tree.rare[leaves[~hit] - len(tree.words)]
                tokens[rows] = np.bincount(texts, minlength=n)
                known[rows] = np.bincount(texts[hit], minlength=n)
                common[rows] = np.bincount(texts[hit], frequent_log[leaves[hit]], n)
                context[rows] = np.bincount(texts, odds, n)
                rare.append(words[~hit].view(np.int64))
                held[rows] = np.bincount(texts[~hit], minlength=n)
            offsets = np.concatenate([[0], np.cumsum(held)]).astype(np.int32)
            flat = np.concatenate(rare) if rare else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in (*carried, "_row")), *map(pa.array, (tokens, known, common, context)),
                 pa.ListArray.from_arrays(offsets, flat)],
                [*carried, "_row", "_tokens", "_known", "_common", "_context", "_rare"])

    numbered = documents.select(*carried, F.monotonically_increasing_id().alias("_row"), "text")
    blank = numbered.drop("text")
    for name, kind in (("_tokens", "long"), ("_known", "long"), ("_common", "double"), ("_context", "double"), ("_rare", "array<long>")):
        blank = blank.withColumn(name, F.lit(None).cast(kind))
    scored = stage(numbered.mapInArrow(score, blank.schema), "scored")
    rare = scored.select("_row", F.explode("_rare").alias("word")).join(counts.table, "word", "left")
    rare = rare.groupBy("_row").agg(
        F.count("n").alias("_more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("_seldom"))
    seldom = F.coalesce("_seldom", F.lit(0.0))
    total = float(np.log10(counts.tokens + SMOOTH * (counts.words + 1)))
    return scored.drop("_rare").join(rare, "_row", "left").select(
        *carried,
        F.col("_tokens").alias("n_tokens"),
        (F.col("_known") + F.coalesce("_more", F.lit(0))).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("_common") + seldom - F.col("_tokens") * total).alias("base_score"),
        (seldom + F.col("_context")).alias("score"),
    )
