"""Stages of the corpus pipeline on rows whose ids repeat or are null."""

from __future__ import annotations

import random

import corpus_pipeline
from fleetmart.llm.staging import stage

COPIED = " ".join(f"copied{i}" for i in range(40))
OTHER = " ".join(f"other{i}" for i in range(40))
ALONE = " ".join(f"alone{i}" for i in range(40))


def stored(spark, rows):
    return stage(spark.createDataFrame(rows, "doc_id long, text string"), "documents")


def test_one_row_of_each_group_stays(spark, scratch):
    docs = stored(spark, [(7, COPIED), (7, COPIED), (None, COPIED), (9, COPIED), (9, ALONE), (None, OTHER), (None, OTHER), (None, None)])
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, scratch)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(7, COPIED), (9, ALONE), (None, OTHER), (None, None)], key=str)


def test_only_rows_with_a_passage_go(spark, scratch):
    spark.createDataFrame([("a", COPIED)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = stored(spark, [(7, COPIED), (7, ALONE), (None, COPIED), (None, OTHER)])
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, scratch)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(7, ALONE), (None, OTHER)], key=str)


def test_all_stages(spark, scratch):
    """Made-up documents, each of which one stage must remove or change."""
    pick = random.Random(2)
    prose = lambda n: " ".join(pick.choice(["the", "of", "river", "and", "stone"]) + pick.choice(["", str(pick.randrange(9999))]) for _ in range(n))
    clean, passage = [prose(60) for _ in range(6)], prose(30)
    texts = [*clean, clean[0], None, "", "too short", f"{prose(40)} {passage}", f"{prose(60)} password: hunter2hunter2"]
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), "own") for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, _file string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left = {}
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = stage(step(spark, docs, scratch), name)
        assert docs.columns == [c.split()[0] for c in schema.split(", ")]
        assert {r[5] for r in docs.collect()} == {"own"}
        left[name] = sorted(r.doc_id for r in docs.collect())
    whole = list(range(6))
    assert left == {"quality": whole + [6, 10, 11], "near_duplicates": whole + [10, 11], "decontamination": whole + [11], "secrets": whole + [11]}
    masked = docs.where("doc_id = 11").first()
    assert "hunter2" not in masked.text and masked.n_chars == len(masked.text)
    mixed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in mixed.collect()} <= set(left["secrets"])

    spark.createDataFrame([], schema).write.parquet(f"{scratch}/none/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
