"""One job per operator: ``(spark, folder)`` to a DataFrame.

``folder`` holds the tables as ``<table>.parquet``.  Each job applies its operator
with production settings to every row and the whole text.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm import (
    decontamination, divergence, jaccard, language_id, language_model, mixing, pii, quality, search, secrets, simhash, toxicity, warc,
)
from fleetmart.llm.text import bucket
from fleetmart.session import new_run_folder

#: Setting with the secret key of pseudonyms.  Values are linked between runs only under one key.
PSEUDONYM_KEY = "spark.fleetmart.pseudonymKey"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter that the model has not seen.
    """
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang", (bucket("doc_id", 4) == 2).alias("held_out"))
    model = language_id.fit_language_model(documents.where("NOT held_out"))
    return language_id.identify_language(documents.select("doc_id", "held_out", "text"), model)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in a mix that repeats no source more than twice."""
    documents = _table(spark, folder, "documents")
    return mixing.mix_sources(documents, max_repeats=2.0).select("doc_id", "source", "epoch", "block", "place")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", (bucket("doc_id", 3) == 1).alias("held_out"))
    labels = _table(spark, folder, "labels").where(bucket("doc_id", 3) != 1)
    model = toxicity.fit_toxicity_model(toxicity.labelled_texts(documents.where("NOT held_out"), labels))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id", "held_out", "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"),
        "n_sentences", "worst_sentence", "worst_score",
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages into WARC bundles and list the records read back from them."""
    archive = new_run_folder(spark, "warc")
    index = warc.write_bundles(_table(spark, folder, "pages"), archive)
    records = warc.read_records(index, archive)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that links of 80 % shingle overlap connect."""
    return jaccard.similarity_groups(_table(spark, folder, "documents"))


def pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced by format-preserving pseudonyms, under the
    session's key or else one made for this run."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    key = spark.conf.get(PSEUDONYM_KEY, None) or token_hex(32)
    return pii.pseudonymize(documents, key).withColumn("n_replaced", F.size("pii_spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by pattern and all spans."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = secrets.fit_token_model(secrets.labelled_tokens(documents))
    found = secrets.find_secrets(documents, model)
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secrets.KINDS),
        F.sha2(secrets.span_text("base_spans"), 256).alias("base_sha256"),
        secrets.span_text("secret_spans").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return quality.quality_rules(documents).drop("text")


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", (bucket("doc_id", 10) == 0).alias("held_out"))
    known = documents.where("NOT held_out")
    counts = language_model.count_words(known)
    return language_model.score_texts(documents, counts, language_model.train_weights(known, counts))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie inside benchmark passages."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        digest.alias("items_sha256"), "contaminated")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return search.top_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that links of nearly equal SimHash fingerprints connect."""
    return simhash.simhash_groups(_table(spark, folder, "documents"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set them apart."""
    return divergence.source_divergence(_table(spark, folder, "documents"))
