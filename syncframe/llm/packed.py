"""Exchanging many small records between tasks as packed columns.

Operators that compare every word position of a corpus would shuffle billions of tiny rows.  Here a task
sorts its records by a 64-bit key, cuts them at fixed key borders into buckets and hands Spark one row per
bucket, whose columns are packed arrays.  Spark shuffles those rows by bucket like any others, so a lost
executor's part is recomputed as usual.  Sorted keys are stored as differences and every array by byte
position, which leaves long runs of equal bytes for the shuffle's own compression.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from syncframe.llm import words

#: Word positions a task gathers before it deals them out; bounds its memory.
RUN_WORDS = 1_500_000


def bucket_count(spark: SparkSession, per_partition: int = 4) -> int:
    """Buckets of one exchange.  Several for each shuffle partition make them small and partitions even; one is
    enough for answers, which are few and come from every bucket of the exchange before."""
    return per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made and run inside remove their shuffle files when they end, not when the driver next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def pack(values: np.ndarray) -> bytes:
    """An array's bytes, ordered by their position in the value."""
    values = np.ascontiguousarray(values)
    return values.view(np.uint8).reshape(len(values), values.dtype.itemsize).T.tobytes() if len(values) else b""


def unpack(blob: bytes, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(blob, np.uint8).reshape(size, len(blob) // size)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(blob: bytes) -> np.ndarray:
    return np.cumsum(unpack(blob, np.uint64), dtype=np.uint64)


def bucket_of(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Buckets that rise with the key, so sorted keys fall into runs of one bucket."""
    return (((keys >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)).astype(np.int32)


def deal(keys: np.ndarray, n_buckets: int, buckets: np.ndarray | None = None, **columns: np.ndarray) -> pa.RecordBatch:
    """Rows (bucket, keys, columns...) of records whose unsigned 64-bit keys are sorted.

    Keys that are no hashes need `buckets` of their own; records are then sorted by bucket and key.
    """
    buckets = bucket_of(keys, n_buckets) if buckets is None else buckets
    cuts = np.flatnonzero(np.diff(buckets, prepend=np.int32(-1)))
    spans = list(zip(cuts, [*cuts[1:], len(keys)], strict=True))
    data = {"bucket": pa.array(buckets[cuts], pa.int32()), "keys": pa.array([pack_sorted(keys[a:b]) for a, b in spans], pa.binary())}
    data |= {name: pa.array([pack(v[a:b]) for a, b in spans], pa.binary()) for name, v in columns.items()}
    return pa.RecordBatch.from_pydict(data)


def gather(table: pa.Table, **dtypes) -> list[np.ndarray]:
    """The keys and the named columns of all of a bucket's rows, one array each."""
    keys = [unpack_sorted(x) for x in table["keys"].to_pylist()]
    out = [np.concatenate(keys) if keys else np.zeros(0, np.uint64)]
    for name, dtype in dtypes.items():
        parts = [unpack(x, dtype) for x in table[name].to_pylist()]
        out.append(np.concatenate(parts) if parts else np.zeros(0, dtype))
    return out


def heads(x: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.r_[True, x[1:] != x[:-1]]) if len(x) else np.zeros(0, np.int64)


def text_runs(
    batches: Iterator[pa.RecordBatch], lower: bool, columns: tuple[str, ...] = ("doc_id",), inside_word: np.ndarray = words.ANY_BYTE, size: int = RUN_WORDS
) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
    """(the named columns, words of each text, hashes of all those words) of runs of whole texts with about `size` words.

    Batches hold the named columns, without nulls, and a string column `text`.
    """
    held: list[tuple] = []
    n_held = 0
    for batch in batches:
        raw, borders = words.text_buffers(batch["text"])
        own = [batch[c].to_numpy(zero_copy_only=False) for c in columns]
        for a, b in words.chunks(borders):
            hashes, _, _, counts = words.hashed_words(raw, borders[a : b + 1], lower, inside_word)
            held.append((*(c[a:b] for c in own), counts, hashes))
            n_held += len(hashes) + (b - a)
            if n_held >= size:
                *values, counts, hashes = (np.concatenate(x) for x in zip(*held, strict=True))
                yield values, counts, hashes
                held, n_held = [], 0
    if held:
        *values, counts, hashes = (np.concatenate(x) for x in zip(*held, strict=True))
        yield values, counts, hashes


def whole_windows(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, text, first word) of every run of `size` words that lies within one text."""
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    h = words.windows(hashes, size)
    inside = first[: len(h)] + size <= counts[text[: len(h)]]
    return h[inside], text[: len(h)][inside], first[: len(h)][inside]
