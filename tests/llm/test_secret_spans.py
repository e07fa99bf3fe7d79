"""Secret spans against a plain scan with Python's ``re``.  All credentials are made up."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from fleetmart.llm import jobs, secrets

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
PATTERNS = [("assign", ASSIGN), ("access", re.compile(r"AKIA[A-Z0-9]+")), ("hex", re.compile(r"[0-9a-f]+"))]
SHORTEST = {"assign": 6, "access": 20, "hex": 24}


def plain_spans(text: str | None) -> list[tuple[int, int, str, int]]:
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS):
        for m in pattern.finditer(text or ""):
            if len(m.group(2) if kind == "assign" else m.group()) >= SHORTEST[kind]:
                found.append((m.start(), rank, kind, m.end()))
    return sorted(found)


def texts() -> list[str | None]:
    pick = random.Random(4)
    bits = ["token=", "abc123", "\U0001f511", "é", " ", "\n", "API_KEY : '", "AKIA" + "Q7" * 8, "0123456789abcdef" * 2, "secret", '"', "=", "x.y", "PassWord:"]
    mixed = ["".join(pick.choice(bits) for _ in range(pick.randrange(1, 60))) for _ in range(150)]
    checksums = "\n".join(f"{hashlib.sha256(bytes([i % 256, i // 256])).hexdigest()}  \U0001f4c4 part{i}" for i in range(3000))
    return [None, "", " ", "token=abc", checksums, "q" * 300_000, *mixed, mixed[0]]


def test_spans_equal_a_plain_scan(spark, scratch):
    rows = list(enumerate(texts()))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in jobs.secret_spans(spark, scratch).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        base = plain_spans(text)
        joined = [f"{kind}:{start}:{end}" for start, _, kind, end in base]
        row = got[doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(joined).encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(b[2] == kind for b in base) for kind, _ in PATTERNS]
        spans = row.spans.split(",") if row.spans else []
        assert [s for s in spans if not s.startswith("random")] == joined
        for start, end in (map(int, s.split(":")[1:]) for s in spans if s.startswith("random")):
            assert all(b[3] <= start or end <= b[0] for b in base)


def test_redaction_equals_a_plain_replacement(spark):
    rows = list(enumerate(texts()))
    model = secrets.TokenModel((0.0,) * secrets.SIZE**2)
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), model)
    got = {r.doc_id: r.text for r in secrets.redact(found).collect()}
    for doc_id, text in rows:
        pieces, at = [], 0
        for start, _, _, end in plain_spans(text):
            if start >= at:
                pieces += [text[at:start], "[SECRET]"]
            at = max(at, end)
        assert got[doc_id] == (text if text is None else "".join(pieces) + text[at:])


def test_no_documents_and_clashing_names(spark):
    model = secrets.TokenModel((0.0,) * secrets.SIZE**2)
    frame = spark.createDataFrame([("token=abcdef", 1, 2)], "text string, base_spans int, other int")
    row = secrets.find_secrets(frame, model).first()
    assert row.other == 2 and [s.kind for s in row.base_spans] == ["assign"]
    assert secrets.redact(secrets.find_secrets(frame.where(F.lit(False)), model)).count() == 0
