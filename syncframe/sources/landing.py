"""Landed API pages: one row per fetched page with the raw JSON body.

A fetch is usable when its status is 200 and its body parses as JSON.  For each
(endpoint, page_no) the latest usable fetch is kept; its body becomes records:
an array body is its elements, an object body the first array-valued key of
`RECORD_KEYS`, any other object one record.  Records stay parsed as VARIANT, so
every decoder reads fields with `try_variant_get` inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Envelope keys that hold the records of a page, tried in this order.
RECORD_KEYS = ["Resources", "users", "vendors", "bills", "payments", "items", "data", "content", "values", "results"]


def vget(v: str | Column, path: str, dtype: str = "string") -> Column:
    """A field of a VARIANT by JSON path, null when absent or of another type."""
    v = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(v, path, dtype)


def with_usable(pages: DataFrame) -> DataFrame:
    """Adds `doc` (the parsed body, null when it is not JSON) and `usable`."""
    return pages.withColumn("doc", F.try_parse_json("body")).withColumn(
        "usable", (F.col("status_code") == 200) & F.col("doc").isNotNull()
    )


def latest_fetches(pages: DataFrame, endpoints: list[str] | None = None) -> DataFrame:
    """The latest usable fetch per (endpoint, page_no): latest fetched_at, then highest row_no.

    The parsed body travels with the choice, so no body is parsed twice.  Pages without an endpoint are left out.
    """
    pages = pages.where("endpoint is not null")
    if endpoints is not None:
        pages = pages.where(F.col("endpoint").isin(endpoints))
    usable = with_usable(pages.select("row_no", "endpoint", "page_no", "fetched_at", "status_code", "body")).where("usable")
    return usable.groupBy("endpoint", "page_no").agg(F.max_by("doc", F.struct("fetched_at", "row_no")).alias("doc"))


def page_records(doc: str | Column) -> Column:
    """The records of one parsed page body as array<variant>."""
    doc = F.col(doc) if isinstance(doc, str) else doc
    arrays = [vget(doc, "$", "array<variant>")] + [vget(doc, f"$.{k}", "array<variant>") for k in RECORD_KEYS]
    return F.coalesce(*arrays, F.array(doc))


def landed_records(pages: DataFrame, endpoints: list[str] | None = None) -> DataFrame:
    """One row per record of the latest usable fetch of every page.

    `pages` are landed pages, or a store of their records (see `store_records`), which is only filtered.  Columns: endpoint, page_no, position (0-based in its page), record_id (id ?? uuid as text),
    complete (the endpoint's highest kept page has no nextPage), rec (VARIANT).
    """
    if "rec" in pages.columns:
        return pages if endpoints is None else pages.where(F.col("endpoint").isin(endpoints))
    fetches = latest_fetches(pages, endpoints)
    last_page = fetches.groupBy("endpoint").agg(
        F.max_by(vget("doc", "$.nextPage").isNull(), "page_no").alias("complete")
    )
    recs = fetches.select("endpoint", "page_no", F.posexplode(page_records("doc")).alias("position", "rec"))
    recs = recs.withColumn("record_id", F.coalesce(vget("rec", "$.id"), vget("rec", "$.uuid")))
    return recs.join(last_page, "endpoint", "left").select(
        "endpoint", "page_no", "position", "record_id", F.coalesce("complete", F.lit(False)).alias("complete"), "rec"
    )


def store_records(pages: DataFrame, path: str) -> DataFrame:
    """Parse all landed pages once and keep their records, a folder for each endpoint.

    Every decoder reads the store like the pages themselves, but only its own endpoint and without parsing bodies.
    """
    landed_records(pages).write.mode("errorifexists").partitionBy("endpoint").parquet(path)
    return stored_records(pages, path)


def stored_records(pages: DataFrame, path: str) -> DataFrame:
    """The store of records that was made of these pages before."""
    return pages.sparkSession.read.schema(landed_records(pages).schema).parquet(path)


def unusable_fetches(pages: DataFrame) -> DataFrame:
    """Fetches set aside: non-200 status or a body that is not JSON, with their status."""
    return with_usable(pages).where(~F.col("usable")).select("row_no", "endpoint", "page_no", "fetched_at", "status_code")


def last_by_id(records: DataFrame, id_col: str = "record_id") -> DataFrame:
    """One record per id: the last in page order (page_no, then position)."""
    cols = [c for c in records.columns if c != id_col]
    return (
        records.where(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.max_by(F.struct(*cols), F.struct("page_no", "position")).alias("_r"))
        .select(id_col, "_r.*")
    )
