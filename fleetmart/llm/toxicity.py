"""Toxicity by multiple-instance learning: documents are labelled, sentences scored.

A sentence's probability is logistic in its words; a document is toxic unless
every sentence is clean (noisy-or), so labels of whole documents are enough to
learn which sentences offend.  A sentence without any telling word has probability
0, so a document's length alone says nothing.  The model is fitted on a bounded, balanced sample
of labelled texts; scoring runs over whole texts in vectorised batches.

Defined results: a null or empty text has no sentence and gets the score of a
document without any (0); without both labels in the sample every score is 0;
equal texts get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.arrays import SEPARATORS, Words, text_slices

FEATURES = 1 << 20
STOPS = np.zeros(256, np.int64)
STOPS[[10, 33, 46, 63]] = 1  # line end ! . ?


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float


def _sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Sentence number of each word, and the text of each sentence."""
    ended = np.cumsum(STOPS[words.data])[words.starts] if len(words.starts) else np.empty(0, np.int64)
    new = np.ones(len(ended), bool)
    new[1:] = (ended[1:] != ended[:-1]) | (words.text[1:] != words.text[:-1])
    return np.cumsum(new) - 1, words.text[new]


def _features(words: Words) -> np.ndarray:
    return (words.hashes % np.uint64(FEATURES)).astype(np.int64)


def _chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _sentence_chance(evidence: np.ndarray, bias: float) -> np.ndarray:
    """Chance of each sentence by the sum of its words' weights: exactly 0 without
    any, and logistic above that."""
    least = _chance(bias)
    return np.where(evidence > 0, np.maximum(_chance(evidence + bias) - least, 0) / (1 - least), 0.0)


def _telling_words(feature: np.ndarray, text: np.ndarray, toxic: np.ndarray, min_contexts: int, min_excess: float) -> np.ndarray:
    """Which features stand in toxic texts far more often than chance explains.

    Each word counts once per distinct preceding word, so that the words of a
    text with many copies do not look telling.
    """
    # Word, preceding word and label packed into one integer each.
    contexts = feature.astype(np.int64)
    contexts *= FEATURES
    contexts += np.roll(feature, 1)
    contexts *= 2
    contexts += toxic[text] > 0
    contexts = np.unique(contexts)
    bad = contexts % 2 > 0
    words = contexts // (2 * FEATURES)
    hits = np.bincount(words[bad], minlength=FEATURES)
    all_contexts = np.bincount(words, minlength=FEATURES)
    expected = all_contexts * (bad.sum() / max(len(contexts), 1))
    return (hits >= min_contexts) & (hits - expected >= min_excess * np.sqrt(np.maximum(expected, 1e-9)))


MAX_TEXTS = 12_000


def labelled_texts(documents: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS) -> DataFrame:
    """``text`` and ``toxic`` of about ``max_texts`` labelled documents, half of each
    label where there are enough, chosen by the hash of ``doc_id``.

    The labels are sampled before the join, so the sample goes to the texts and
    no text is shuffled.
    """
    labels = labels.where("toxic IN (0, 1)").select("doc_id", "toxic").distinct()
    counts = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    limits = [max_texts / 2 / counts.get(toxic, 1) for toxic in (0, 1)]
    chosen = labels.where(share < F.when(F.col("toxic") == 1, limits[1]).otherwise(limits[0]))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def fit_toxicity_model(labelled: DataFrame, max_texts: int = MAX_TEXTS, steps: int = 1000, min_contexts: int = 4,
                       min_excess: float = 4.5, rate: float = 1.0, bias: float = -9.0, prior: float = 0.1) -> ToxicityModel | None:
    """Learn from columns ``text`` and ``toxic`` (0 or 1); None unless both labels occur.

    The fit takes about ``max_texts`` texts, half of each label where there are
    enough, chosen by the text's hash.  Only words that stand in toxic texts at
    least ``min_contexts`` times and ``min_excess`` standard deviations more often
    than expected carry weight.  A sentence is as likely toxic as not once its words
    weigh about ``-bias`` together.  ``prior`` is the weight of all toxic texts together.
    """
    labelled = labelled.where("text IS NOT NULL AND toxic IN (0, 1)")
    counts = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    limit = F.when(F.col("toxic") == 1, max_texts / 2 / counts[1]).otherwise(max_texts / 2 / counts[0])
    sample = labelled.where(share < limit).select("text", "toxic").distinct().orderBy(F.xxhash64("text")).toArrow()
    toxic = sample.column("toxic").to_numpy().astype(np.float64)
    features, sentences, owners, texts, at = [], [], [], [], 0
    for start, _, words in text_slices(sample.column("text"), SEPARATORS):
        sentence, owner = _sentences(words)
        features.append(_features(words).astype(np.int32))
        sentences.append((sentence + at).astype(np.int32))
        owners.append((owner + start).astype(np.int32))
        texts.append((words.text + start).astype(np.int32))
        at += len(owner)
    feature, sentence, owner, text = (np.concatenate(x) for x in (features, sentences, owners, texts))
    known = _telling_words(feature, text, toxic, min_contexts, min_excess)
    keep = known[feature]
    place = np.cumsum(known) - 1
    feature, sentence = place[feature[keep]], sentence[keep]
    weights, speed = np.full(int(known.sum()), -bias), np.full(int(known.sum()), 1e-8)
    balance = np.where(toxic > 0, prior / max(toxic.sum(), 1), (1 - prior) / max((1 - toxic).sum(), 1)) * len(toxic)
    for _ in range(steps):
        evidence = np.bincount(sentence, weights[feature], len(owner))
        clean = np.exp(np.bincount(owner, np.log1p(-np.minimum(_sentence_chance(evidence, bias), 1 - 1e-12)), len(toxic)))
        pull = np.where(toxic > 0, clean / np.maximum(1 - clean, 1e-6), -1.0) * balance / len(toxic)
        step = _chance(evidence + bias) * pull[owner]  # the slope of -log(1 - chance)
        gradient = np.bincount(feature, step[sentence], len(weights))
        speed += gradient**2
        weights = np.maximum(weights + rate * gradient / np.sqrt(speed), 0)
    full = np.zeros(FEATURES, np.float32)
    full[known] = weights
    return ToxicityModel(full, float(bias))


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``documents`` without ``text``, with ``score``, ``n_sentences`` and the worst
    sentence: ``worst_sentence`` (its number from 0) and ``worst_score``."""
    added = {"score": 0.0, "n_sentences": 0, "worst_sentence": 0, "worst_score": 0.0}
    carried = [c for c in documents.columns if c not in ("text", *added)]
    blank = documents.select(*carried)
    for name, value in added.items():
        blank = blank.withColumn(name, F.lit(value).cast("double" if isinstance(value, float) else "long"))
    if model is None:
        return blank
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            rows = len(batch)
            total, count = np.zeros(rows), np.zeros(rows, np.int64)
            worst, peak = np.zeros(rows, np.int64), np.zeros(rows)
            for start, stop, words in text_slices(batch.column("text"), SEPARATORS):
                sentence, owner = _sentences(words)
                chance = _sentence_chance(np.bincount(sentence, model.weights[_features(words)], len(owner)), model.bias)
                n = stop - start
                total[start:stop] = -np.expm1(np.bincount(owner, np.log1p(-np.minimum(chance, 1 - 1e-12)), n))
                count[start:stop] = np.bincount(owner, minlength=n)
                order = np.lexsort((-np.arange(len(owner)), chance, owner))  # the last of each text: highest, then earliest
                last = order[np.flatnonzero(np.diff(owner, append=-1))]
                first = np.searchsorted(owner, owner[last])
                worst[start + owner[last]], peak[start + owner[last]] = last - first, chance[last]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carried), *map(pa.array, (total, count, worst, peak))], [*carried, *added]
            )

    return documents.select(*carried, "text").mapInArrow(score, blank.schema)
