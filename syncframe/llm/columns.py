"""Column expressions over whole texts, made of built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often `use` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_words(text: Column) -> Column:
    """Runs of characters other than space and the controls 0x09 to 0x0D."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def document_key() -> Column:
    """A document's doc_id, or a hash of its source and text if it has none."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.col("source").cast("string"), F.col("text").cast("string")))
