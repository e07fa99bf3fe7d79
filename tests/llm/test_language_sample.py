"""The training sample of language identification on texts with many copies."""

from __future__ import annotations

from fleetmart.llm import language_id


def test_copies_count_once(spark):
    rows = [("der fluss und der stein", "de")] * 60 + [("the river and the stone", "en")] * 60 + [("12 34", "en"), (None, "de")]
    frame = spark.createDataFrame(rows, "text string, lang string")
    for per_language in (1, 100):
        sample = language_id.labelled_sample(frame, per_language)
        assert sorted(sample) == [("der fluss und der stein", "de"), ("the river and the stone", "en")]
