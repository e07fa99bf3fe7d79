"""Language identification with string kernels.

Two texts are as similar as the blended spectrum presence kernel says: the
number of distinct byte n-grams (one to three bytes) that both hold, divided by
the geometric mean of how many each holds.  A bounded set of landmark texts
gives the Nyström approximation of that kernel, kernel ridge regression learns
one score per language against the rest, and batches of texts are scored with
two matrix products: n-gram presence times landmarks, times coefficients.

Defined results: a text that is null or has no letter is ``und`` with score 0;
without labelled texts every text is ``und``; equal texts get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.arrays import LOWER
from fleetmart.llm.staging import stage

UNKNOWN = "und"
BATCH_TEXTS = 256
BATCH_BYTES = 1 << 21
TRIGRAMS = 1 << 21  # 7 bits for each byte of a trigram


def _symbols() -> np.ndarray:
    """Seven-bit symbol of each byte: letters, bytes of other scripts, and 0 for the rest."""
    table = np.zeros(256, np.int32)
    table[97:123] = np.arange(1, 27)
    table[128:] = 27 + np.arange(128) % 100
    return table[LOWER]


SYMBOLS = _symbols()


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the text and code of every n-gram, n from 1 to 3.  Runs of
    non-letters count as one gap; grams do not cross texts."""
    symbols = SYMBOLS[data]
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    keep = np.ones(len(symbols), bool)
    keep[1:] = (symbols[1:] > 0) | (symbols[:-1] > 0)
    symbols, text = symbols[keep], text[keep]
    codes, owners = [symbols], [text]
    for n in (2, 3):
        if len(symbols) >= n:
            code = symbols[: len(symbols) - n + 1].copy()
            for k in range(1, n):
                code = code * 128 + symbols[k: len(symbols) - n + 1 + k]
            same = text[: len(code)] == text[n - 1:]
            codes.append(code[same])
            owners.append(text[: len(code)][same])
    starts = (0, 128, 128 + (1 << 14))  # codes of longer n-grams follow those of shorter ones
    return np.concatenate(owners), np.concatenate([code + start for code, start in zip(codes, starts)])


GRAM_CODES = 128 + (1 << 14) + TRIGRAMS


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    column: np.ndarray  # of each n-gram code: its place among the landmarks' n-grams, or one past them
    landmarks: np.ndarray  # n-grams by landmarks, each scaled by its own number of n-grams
    coefficients: np.ndarray  # landmarks by languages


def _kernel(data: np.ndarray, offsets: np.ndarray, column: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel of each text with each landmark."""
    texts, width = len(offsets) - 1, landmarks.shape[0] + 1
    owner, code = _grams(data, offsets)
    present = np.zeros(texts * width, np.float32)
    present[owner.astype(np.int64) * width + column[code]] = 1
    # Distinct n-grams of the whole text, those that no landmark has included.
    other = np.unique(owner[column[code] == width - 1].astype(np.int64) * GRAM_CODES + code[column[code] == width - 1])
    present = present.reshape(texts, width)[:, :-1]
    size = present.sum(axis=1) + np.bincount(other // GRAM_CODES, minlength=texts)
    return present @ landmarks / np.sqrt(np.maximum(size, 1))[:, None]


def _batches(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + BATCH_BYTES, "right")) - 1
        stop = min(max(stop, start + 1), start + BATCH_TEXTS, len(column))
        yield start, data[offsets[start]: offsets[stop]], offsets[start: stop + 1] - offsets[start]
        start = stop


def labelled_sample(documents: DataFrame, per_language: int) -> list[tuple[str, str]]:
    """About ``per_language`` distinct texts of each label, or all where there are
    fewer, chosen by the text's hash."""
    labelled = documents.where("text IS NOT NULL AND lang IS NOT NULL").where(F.col("text").rlike(r"\p{L}"))
    labelled = labelled.select("lang", F.xxhash64("text").alias("key"), "text")
    keys = stage(labelled.select("lang", "key").distinct(), "labelled-texts")
    share = F.pmod("key", F.lit(1 << 30)) / float(1 << 30)
    chosen = keys.join(F.broadcast(keys.groupBy("lang").count()), "lang").where(share * F.col("count") < per_language)
    texts = labelled.join(F.broadcast(chosen.select("lang", "key")), ["lang", "key"]).dropDuplicates(["lang", "key"])
    return [(row["text"], row["lang"]) for row in texts.orderBy("key", "lang").collect()]


def fit_language_model(documents: DataFrame, landmarks_per_language: int = 40, per_language: int = 400,
                       ridge: float = 1e-2) -> LanguageModel | None:
    """Learn from columns ``text`` and ``lang``; None without a labelled text.

    The fit uses about ``per_language`` texts of each language, of which the
    first ``landmarks_per_language`` are landmarks.
    """
    sample = labelled_sample(documents, per_language)
    if not sample:
        return None
    languages = tuple(sorted({lang for _, lang in sample}))
    seen: dict[str, int] = dict.fromkeys(languages, 0)
    marks = []
    for text, lang in sample:
        if seen[lang] < landmarks_per_language:
            seen[lang] += 1
            marks.append(text)
    column = np.full(GRAM_CODES, -1, np.int64)
    presence = []
    for _, data, offsets in _batches(pa.array(marks, pa.string())):
        owner, code = _grams(data, offsets)
        presence += [np.unique(code[owner == i]) for i in range(len(offsets) - 1)]
    vocabulary = np.unique(np.concatenate(presence))
    column[vocabulary] = np.arange(len(vocabulary))
    column[column < 0] = len(vocabulary)
    landmarks = np.zeros((len(vocabulary), len(marks)), np.float32)
    for i, codes in enumerate(presence):
        landmarks[column[codes], i] = 1 / np.sqrt(len(codes))
    between = (landmarks.T @ landmarks).astype(np.float64)
    values, vectors = np.linalg.eigh(between)
    good = values > 1e-6 * values.max()
    project = vectors[:, good] / np.sqrt(values[good])
    texts = pa.array([text for text, _ in sample], pa.string())
    mapped = np.concatenate([_kernel(d, o, column, landmarks) for _, d, o in _batches(texts)]).astype(np.float64) @ project
    target = np.where(np.array([lang for _, lang in sample])[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    weight = np.zeros(len(sample))
    for i in range(len(languages)):
        weight[target[:, i] > 0] = 1 / max((target[:, i] > 0).sum(), 1)
    gram = mapped.T @ (mapped * weight[:, None]) + ridge * np.eye(mapped.shape[1]) / len(languages)
    solved = np.linalg.solve(gram, mapped.T @ (target * weight[:, None]))
    return LanguageModel(languages, column.astype(np.int32), landmarks, (project @ solved).astype(np.float32))


def identify_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``documents`` without ``text``, with ``lang_pred`` and ``score`` (0 to 1)."""
    carried = [c for c in documents.columns if c not in ("text", "lang_pred", "score")]
    frame = documents.select(*carried, "text")
    if model is None:
        return frame.drop("text").withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    schema = frame.drop("text").withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema
    frame = frame.withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN])
        for batch in batches:
            best, chance = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            for start, data, offsets in _batches(batch.column("text")):
                margins = _kernel(data, offsets, model.column, model.landmarks) @ model.coefficients
                odds = np.exp(4 * (margins - margins.max(axis=1, keepdims=True)))
                rows = slice(start, start + len(margins))
                best[rows], chance[rows] = margins.argmax(axis=1), 1 / odds.sum(axis=1)
            letters = batch.column("_letters").to_numpy(zero_copy_only=False).astype(bool)
            best[~letters], chance[~letters] = len(names) - 1, 0.0
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carried), pa.array(names[best], pa.string()), pa.array(chance)],
                [*carried, "lang_pred", "score"],
            )

    return frame.mapInArrow(score, schema)
