"""Privacy jobs: free-text redaction, record redaction, identifier masking and PII scans."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.operators.privacy import has_match, mask, redact_record, redact_text
from syncframe.sources.landing import landed_records
from syncframe.sources.tables import read_table

# The dashed SSN shape counted by the PII scan.
DASHED_SSN = r"(?U)\b\d{3}-\d{2}-\d{4}\b"


def text_redaction(spark: SparkSession, base: str, profile: str = "expense", max_len: int | None = None) -> DataFrame:
    """Every document with personal data replaced by placeholders, whole text, patterns in order."""
    d = read_table(spark, base, "documents").select("doc_id", "lang", "text")
    red = redact_text(F.col("text"), profile, max_len)
    return d.select(
        "doc_id",
        "lang",
        red.alias("redacted"),
        F.size(F.regexp_extract_all(red, F.lit(r"\[(EMAIL|PHONE|SSN|ZIP|CARD|DATE|IP|ADDRESS)\]"), F.lit(0))).alias("redactions"),
    )


def document_pii_scan(spark: SparkSession, base: str) -> DataFrame:
    """Per language: documents, and documents containing emails, phones, IP addresses or dashed SSNs."""
    d = read_table(spark, base, "documents").select("lang", "text")
    t = F.col("text")
    return d.groupBy("lang").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(has_match(t, ["email"])).alias("with_email"),
        F.count_if(has_match(t, ["phone"])).alias("with_phone"),
        F.count_if(has_match(t, ["ip"])).alias("with_ip"),
        F.count_if(F.coalesce(t.rlike(DASHED_SSN), F.lit(False))).alias("with_ssn"),
    )


def column_masking(spark: SparkSession, base: str) -> DataFrame:
    """uuid and external id of every expense user masked for display."""
    t = read_table(spark, base, "expense_target")
    return t.select("row_no", mask(F.col("uuid")).alias("uuid_masked"), mask(F.col("external_id")).alias("external_id_masked"))


def record_redaction(spark: SparkSession, base: str, profile: str = "expense") -> DataFrame:
    """Landed records with secret fields, token-like values and personal data redacted, as JSON text.

    Records are redacted in one pass as they are, whatever their fields hold: objects, lists, plain text, or
    different types from record to record.
    """
    recs = landed_records(read_table(spark, base, "landed_pages"))
    texts = recs.select("endpoint", "page_no", "position", "record_id", F.to_json("rec").alias("redacted"))

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [None if x is None else json.dumps(redact_record(json.loads(x), profile), ensure_ascii=False, separators=(",", ":")) for x in batch["redacted"].to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("redacted"), "redacted", pa.array(done, pa.string()))

    return texts.mapInArrow(redact, texts.schema)
