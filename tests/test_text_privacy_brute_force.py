"""Text redaction and the PII scan against the same patterns applied row by row with Python's re."""

import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from oracle import data_dir
from syncframe.operators.privacy import PII_PATTERNS, PROFILE_SKIPS
from syncframe.plans.privacy import DASHED_SSN, document_pii_scan, text_redaction

# Python's re is Unicode-aware for str patterns, as the JVM patterns are with (?U).
COMPILED = [(n, re.compile(p[4:] if p.startswith("(?i)") else p, re.IGNORECASE if p.startswith("(?i)") else 0), ph) for n, p, ph in PII_PATTERNS]


def redact(text, profile="expense"):
    if text is None:
        return None
    for name, pattern, placeholder in COMPILED:
        if name not in PROFILE_SKIPS[profile]:
            text = pattern.sub(placeholder, text)
    return text


def test_text_redaction_matches_python(spark):
    base = data_dir("sf0.001")
    docs = pq.read_table(f"{base}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    want = {d["doc_id"]: redact(d["text"]) for d in docs}
    got = {r.doc_id: r.redacted for r in text_redaction(spark, base).select("doc_id", "redacted").collect()}
    assert got == want


def test_odd_text_rows(spark):
    # made-up personal data for the test
    rows = [
        ("Café 12345 naïve é12345 x",),
        ("call +1 (555) 123-4567 or +1-555-987-6543 now",),
        ("card 4111 1111 1111 1111, ip 256.1.1.999, on 12/31/99",),
        ("",),
        (None,),
        ("nothing to see",),
    ]
    df = spark.createDataFrame(rows, "t string")
    from syncframe.operators.privacy import redact_text

    for profile in ("expense", "travel"):
        got = [r[0] for r in df.select(redact_text(F.col("t"), profile)).collect()]
        assert got == [redact(r[0], profile) for r in rows]


def test_pii_scan_matches_python(spark):
    base = data_dir("sf0.001")
    docs = pq.read_table(f"{base}/documents.parquet", columns=["lang", "text"]).to_pylist()
    pats = {n: p for n, p, _ in COMPILED}
    ssn = re.compile(DASHED_SSN[4:])
    want = {}
    for d in docs:
        t = d["text"] or ""
        w = want.setdefault(d["lang"], [0, 0, 0, 0, 0])
        w[0] += 1
        w[1] += bool(pats["email"].search(t)) if d["text"] is not None else 0
        w[2] += bool(pats["phone"].search(t)) if d["text"] is not None else 0
        w[3] += bool(pats["ip"].search(t)) if d["text"] is not None else 0
        w[4] += bool(ssn.search(t)) if d["text"] is not None else 0
    got = {r.lang: [r.documents, r.with_email, r.with_phone, r.with_ip, r.with_ssn] for r in document_pii_scan(spark, base).collect()}
    assert got == want
