"""Exponents that meet a target entropy, and mixes made from them."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from fleetmart.llm import mixing

SHARES = [0.7, 0.2, 0.1]


@pytest.mark.parametrize("target", [1.0, 0.8, 0.3, 0.001, math.log(3)])
def test_entropy_is_met_above_and_below_the_natural_one(target):
    exponent = mixing.find_exponent(SHARES, target_entropy=target)
    assert mixing.entropy(mixing.tempered(SHARES, exponent)) == pytest.approx(target, abs=1e-6)


def test_targets_out_of_reach_are_refused():
    for shares, target in ((SHARES, 1.2), ([0.4, 0.4, 0.2], 0.5), (SHARES, -0.1)):
        with pytest.raises(ValueError):
            mixing.find_exponent(shares, target_entropy=target)
    with pytest.raises(ValueError):
        mixing.find_exponent(SHARES, max_repeats=2.0, target_entropy=1.0)


def test_mix_has_the_target_entropy(spark):
    rows = [(i, f"word{i} " * 5, "a" if i < 700 else "b" if i < 900 else "c") for i in range(1000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    uses = Counter(r.source for r in mixing.mix_sources(frame, target_entropy=1.05).select("source").collect())
    total = sum(uses.values())
    assert mixing.entropy([n / total for n in uses.values()]) == pytest.approx(1.05, abs=0.02)
