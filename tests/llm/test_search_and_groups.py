"""Ranked search, SimHash groups and source divergence, each against a plain
Python version over small tables with odd rows.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from fleetmart.llm import jobs, search, simhash
from fleetmart.llm.transducer import build

LOWER = {i: i + 32 for i in range(65, 91)}
DOCUMENT = "doc_id long, text string, lang string, source string, score double, rank long, node string"
SYLLABLES = ["ta", "ri", "on", "é", "Sel", "mu", "ka", "ñe", "st", "or"]


def texts() -> list[str | None]:
    """Made-up prose with near copies, exact copies and odd rows."""
    pick = random.Random(7)
    word = lambda: "".join(pick.choice(SYLLABLES) for _ in range(pick.randrange(1, 4)))
    plain = [" ".join(word() for _ in range(pick.randrange(3, 80))) + pick.choice([".", "\n", "", " 42"]) for _ in range(150)]
    long = " ".join(word() for _ in range(4000))
    near = [" ".join(w if j != 37 * i else "changed" for j, w in enumerate(long.split(" "))) for i in range(1, 60)]
    return [None, "", " \t\n", "one", "\n\n", "é" * 3000, "A-b_c d1", *plain, *plain[:20], long, *near]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    pick = random.Random(3)
    rows = [(i, t, pick.choice(["en", "de", "en", None, ""]), pick.choice(["web", "Web", "é", "books", None]), 0.5, 1, "x")
            for i, t in enumerate(texts())]
    rows += [(None, "ta ri on one", "xx", "web", 0.5, 1, "x"), rows[30], rows[31]]
    items = [(i, rows[i * 9 + 8][1][:120]) for i in range(15)] + [(90, None), (91, ""), (92, "nowhere9"), (93, "ta TA ta"), (93, "one one")]
    spark.createDataFrame(rows, DOCUMENT).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], DOCUMENT).write.parquet(f"{folder}/none/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/none/benchmark.parquet")
    return folder, rows, items


# ------------------------------------------------------------ ranked search


def terms_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_search(rows, items):
    held = [(r[0], Counter(terms_of(r[1]))) for r in rows]
    held = [(i, c) for i, c in held if c]
    total, df = sum(sum(c.values()) for _, c in held), Counter(t for _, c in held for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1)))
    out = []
    for item, text in items:
        scored = []
        for doc, counts in held:
            m = 10 + 90 * sum(counts.values()) * len(held) // total
            score = sum(weight(t) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m)) for t in set(terms_of(text)) if counts[t])
            if score > 0:
                scored.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:10], 1)]
    return out


def test_search_equals_scoring_every_pair(spark, tables, monkeypatch):
    folder, rows, items = tables
    want = plain_search(rows, items)
    assert Counter(map(tuple, jobs.benchmark_search(spark, folder).collect())) == Counter(want)
    # Small hierarchies, several item trees and several parts give the same.
    for name, value in {"PART_BYTES": 500, "BLOCK_TERMS": 30, "LEAF": 2, "FAN": 2, "SEEDS": 3}.items():
        monkeypatch.setattr(search, name, value)
    assert Counter(map(tuple, jobs.benchmark_search(spark, folder).collect())) == Counter(want)
    assert jobs.benchmark_search(spark, f"{folder}/none").count() == 0


# ------------------------------------------------------------ fingerprints


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i: i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks):
    """The smallest id of each row's group, by comparing all pairs."""
    group = list(range(len(marks)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(marks)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 4:
                group[root(i)] = root(j)
    return [root(i) for i in range(len(marks))]


@pytest.mark.parametrize("crowd", [32, 3])
def test_fingerprint_groups_equal_comparing_every_pair(spark, tables, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    monkeypatch.setattr(simhash, "BLOCK", 4 * crowd)
    folder, rows, _ = tables
    marks = [plain_fingerprint(r[1]) for r in rows]
    roots = plain_groups(marks)
    smallest = defaultdict(list)
    for r, root in zip(rows, roots):
        if r[0] is not None:
            smallest[root].append(r[0])
    want = Counter((r[0], f"{mark:016x}", min(smallest[root], default=None)) for r, mark, root in zip(rows, marks, roots))
    assert len(smallest) < 190
    assert Counter(map(tuple, jobs.fingerprint_groups(spark, folder).collect())) == want
    assert jobs.fingerprint_groups(spark, f"{folder}/none").count() == 0


def test_fingerprints_up_to_four_bits_apart_share_a_key():
    pick = np.random.default_rng(1)
    marks = pick.integers(0, 1 << 63, 3000, np.uint64) << np.uint64(1)
    other = marks.copy()
    for _ in range(4):
        other ^= np.uint64(1) << pick.integers(0, 64, len(marks)).astype(np.uint64)
    keys = [set(zip(*map(np.ndarray.tolist, simhash.fuzzy_keys(m)))) for m in (marks, other)]
    assert {place for place, _ in keys[0] & keys[1]} == set(range(len(marks)))


# ------------------------------------------------------------ source divergence


def plain_divergence(rows, top):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = []
    for lang, held in docs.items():
        kept = sorted((t for t in held if held[t] >= 3), key=str.encode)
        mine = {source: c for (name, source), c in counts.items() if name == lang}

        def shares(c):
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 1) // total for t in kept}

        p = {source: shares(c) for source, c in mine.items()}
        q = shares(sum(mine.values(), Counter()))
        for source, c in mine.items():
            apart = {o: sum((p[source][t] - p[o][t]) ** 2 // p[o][t] for t in kept) for o in mine if o != source}
            telling = {t: (p[source][t] - q[t]) ** 2 // q[t] for t in kept if c[t] and p[source][t] > q[t]}
            for part, values, last in (("pair", apart, None), ("term", telling, top)):
                ranked = sorted(values, key=lambda k: (-values[k], k.encode()))[:last]
                out += [(lang, source, part, item, values[item], rank) for rank, item in enumerate(ranked, 1)]
    return out


def test_divergence_equals_counting_every_term(spark, tables, monkeypatch):
    from fleetmart.llm import divergence

    folder, rows, _ = tables
    want = plain_divergence(rows, 200)
    assert {r[2] for r in want} == {"pair", "term"}
    assert Counter(map(tuple, jobs.source_differences(spark, folder).collect())) == Counter(want)
    # Many small transducers, loaded a few at a time, give the same.
    for name, value in {"STRETCH": 400, "PASS_BYTES": 30_000, "TERMS": 70, "GATHERED": 100}.items():
        monkeypatch.setattr(divergence, name, value)
    assert Counter(map(tuple, jobs.source_differences(spark, folder).collect())) == Counter(want)
    assert jobs.source_differences(spark, f"{folder}/none").count() == 0


def test_transducer_numbers_its_words():
    words = sorted({"".join(random.Random(i).choices(SYLLABLES, k=i % 6 + 1)).encode() for i in range(2000)})
    made = build(words)
    asked = words + [w + b"x" for w in words] + [w[:-1] for w in words if w[:-1]]
    end = np.cumsum([len(w) for w in asked])
    begin = end - [len(w) for w in asked]
    place = {w: i for i, w in enumerate(words)}
    assert made.ordinals(np.frombuffer(b"".join(asked), np.uint8), begin, end).tolist() == [place.get(w, -1) for w in asked]
    assert [made.word(i) for i in range(len(words))] == words
