"""Removing passages that repeat across a corpus.

Every run of `min_words` words of a document is a window, known by the 64-bit hash of its words, so it travels
as one number.  Windows are dealt out by ranges of that hash, and equal ones meet in one task.  There is no
suffix tree: all windows have the same length, for which equal hashes say as much.  Of equal windows the
earliest stays, the words of all others go.  Overlapping windows of one document join into longer passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm import packed, words
from syncframe.sources.tables import read_table

_SUFFIXES = "bucket int, keys binary, docs binary, firsts binary, known boolean"
_SPANS = "doc_id long, spans array<int>"


def _rows(keys, n_buckets, docs, firsts, known):
    batch = packed.deal(keys, n_buckets, docs=docs, firsts=firsts)
    return batch.append_column("known", pa.array([known] * batch.num_rows, pa.bool_()))


def _nodes(keys: np.ndarray, doc: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Suffixes ordered by node, the earliest of each node first, and marks on those that are later ones
    and on those that repeat the first.  Rows that share an id are one document: a suffix never repeats itself."""
    order = np.argsort(keys, kind="stable")
    keys, doc, first = keys[order], doc[order], first[order]
    later = np.zeros(len(keys), bool)
    later[1:] = keys[1:] == keys[:-1]
    shared = np.flatnonzero(later | np.r_[later[1:], False])
    order = shared[np.lexsort((first[shared], doc[shared], keys[shared]))]
    doc[shared], first[shared] = doc[order], first[order]
    head = np.flatnonzero(~later)[np.cumsum(~later) - 1] if len(keys) else np.zeros(0, np.int64)
    return keys, doc, first, later, later & ((doc != doc[head]) | (first != first[head]))


def _doc_keys(docs: np.ndarray) -> np.ndarray:
    return words.mix(docs.astype(np.uint64) + np.uint64(1))


def repeated_spans(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """(doc_id, spans) of documents with words to remove: spans holds first and end word, pair after pair."""
    n_buckets, n_answers = packed.bucket_count(docs.sparkSession), packed.bucket_count(docs.sparkSession, 1)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids,), counts, hashes in packed.text_runs(batches, lower=False):
            keys, text, first = packed.whole_windows(hashes, counts, min_words)
            doc = ids[text]
            # Only a run's earliest suffix of each node travels on; the others are known to be repeats.
            keys, doc, first, later, repeated = _nodes(keys, doc, first.astype(np.uint32))
            if (~later).any():
                yield _rows(keys[~later], n_buckets, doc[~later], first[~later], False)
            yield from _to_documents(doc[repeated], first[repeated], n_answers)

    def nodes(table: pa.Table) -> pa.Table:
        known = table.filter(table["known"])
        keys, doc, first = packed.gather(table.filter(pa.compute.invert(table["known"])), docs=np.int64, firsts=np.uint32)
        _, doc, first, _, repeated = _nodes(keys, doc, first)
        found = pa.Table.from_batches(_to_documents(doc[repeated], first[repeated], n_answers), schema=table.schema)
        return pa.concat_tables([known, found])

    def joined(table: pa.Table) -> pa.Table:
        _, doc, first = packed.gather(table, docs=np.int64, firsts=np.uint32)
        order = np.lexsort((first, doc))
        doc, first = doc[order], first[order].astype(np.int64)
        fresh = np.ones(len(doc), bool)
        fresh[1:] = (doc[1:] != doc[:-1]) | (first[1:] > first[:-1] + min_words)
        begins = np.flatnonzero(fresh)
        ends = np.r_[begins[1:], len(doc)] - 1
        pairs = np.stack([first[begins], first[ends] + min_words], 1).astype(np.int32).ravel()
        owners = doc[begins]
        cuts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]]) if len(owners) else np.zeros(0, int)
        spans = pa.ListArray.from_arrays(pa.array(np.r_[cuts * 2, len(pairs)].astype(np.int32)), pa.array(pairs))
        return pa.table({"doc_id": pa.array(owners[cuts], pa.int64()), "spans": spans})

    found = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(suffixes, _SUFFIXES)
    found = found.groupBy("bucket", "known").applyInArrow(nodes, _SUFFIXES)
    return found.groupBy("bucket").applyInArrow(joined, _SPANS)


def _to_documents(doc: np.ndarray, first: np.ndarray, n_buckets: int) -> list[pa.RecordBatch]:
    """Repeated suffixes on their way to their document's bucket."""
    if not len(doc):
        return []
    keys = _doc_keys(doc)
    order = np.lexsort((first, keys))
    return [_rows(keys[order], n_buckets, doc[order], first[order], True)]


def remove_repeats(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Documents without the passages of `min_words` words or more that also occur earlier.

    A word is a run of characters other than space and the controls 0x09 to 0x0D.  It goes if some window of
    `min_words` words that covers it also starts earlier: in a document with a smaller doc_id, or further up
    in the same one.  All windows are judged on the input.  Returns doc_id, n_words, n_removed and kept_text,
    the remaining words joined by single spaces.  A null text counts as empty; documents shorter than a
    window stay whole; of equal texts the one with the smallest doc_id stays.  Rows that share a doc_id are
    treated as one document.  Rows without a doc_id are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"n_words": [], "n_removed": [], "kept_text": []}
            for text, spans in zip(batch["text"], batch["spans"], strict=True):
                parts = (text.as_py() or "").encode().split()
                kept, at = [], 0
                pairs = spans.as_py() or []
                for a, b in zip(pairs[::2], pairs[1::2], strict=True):
                    kept += parts[at:a]
                    at = b
                kept += parts[at:]
                out["n_words"].append(len(parts))
                out["n_removed"].append(len(parts) - len(kept))
                out["kept_text"].append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(out["n_words"], pa.int64()), pa.array(out["n_removed"], pa.int64()), pa.array(out["kept_text"], pa.string())],
                ["doc_id", *out],
            )

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spans = repeated_spans(texts, min_words)
    return texts.join(spans, "doc_id", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document after repeated 20-word passages are removed."""
    kept = remove_repeats(read_table(spark, folder, "documents"), min_words=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
