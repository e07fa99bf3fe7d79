"""Prepares a training corpus from raw documents, stage by stage.

Each stage takes what the one before kept, as a stored table, and applies one
operator to all of it:

1. quality: documents that break the quality rules go;
2. near duplicates: of each group of near copies one row stays, with the smallest id;
3. decontamination: documents that hold a benchmark passage go;
4. secrets: credentials in the text are replaced by a mark;
5. mix: every document is placed, once or repeatedly, so that sources reach
   their target weights.

Ids may repeat or be null: rows are told apart by where they are stored.  A null
text fails the quality rules, an empty table gives an empty corpus, and further
columns pass through all stages but the last, whatever their names.

``run(spark, folder)`` applies them to ``documents`` in ``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm.decontamination import contamination
from fleetmart.llm.jaccard import similarity_groups
from fleetmart.llm.mixing import mix_sources
from fleetmart.llm.quality import quality_rules
from fleetmart.llm.secrets import find_secrets, fit_token_model, labelled_tokens, redact
from fleetmart.llm.staging import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules.

    The row number keeps the optimizer from moving the filter below the verdict, where it
    would be worked out again for each of its conditions.
    """
    judged = quality_rules(docs.select("text", F.struct(*docs.columns).alias("row")))
    once = F.col("kept") & (F.monotonically_increasing_id() >= 0)
    return judged.select("row", once.alias("kept")).where("kept").select("row.*")


PLACE = ["_file", "_index"]


def with_place(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the whole ``row`` of ``docs``, a stored table, with the columns
    ``PLACE`` that name each row."""
    place = {"_file": F.xxhash64("_metadata.file_path"), "_index": F.col("_metadata.row_index")}
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"), *(value.alias(name) for name, value in place.items()))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group: the one with the smallest id, or any if none has an id."""
    rows = with_place(docs)
    ranked = rows.withColumn("doc_id", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *PLACE))
    surplus = similarity_groups(ranked).where("doc_id != component_id").select(*(f"doc_id.{name}" for name in PLACE))
    return rows.join(surplus, PLACE, "left_anti").select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no ten-word passage with the benchmark."""
    rows = with_place(docs)
    found = contamination(rows.select(F.struct(*PLACE).alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return rows.join(found.where("contaminated").select("doc_id.*"), PLACE, "left_anti").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials in the text replaced and ``n_chars`` counted anew."""
    packed = docs.select("text", F.struct(*docs.columns).alias("row"))
    found = redact(find_secrets(packed, fit_token_model(labelled_tokens(docs))))
    n_chars = F.when(F.size("secret_spans") > 0, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))
    new = {"text": F.col("text"), "n_chars": n_chars.alias("n_chars")}
    return found.select(*(new.get(name, F.col(f"row.`{name}`")) for name in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document once per use, with its place in the mix."""
    return mix_sources(docs, max_repeats=2.0)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed corpus made from ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), f"corpus-{name}")
    return docs
