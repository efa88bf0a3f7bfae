"""Versions written by micro-batches.

Batch N writes its output once, under `<root>/batch=N/attempt=<id>`, and the version counts once that
attempt's `_SUCCESS` marker exists.  A replayed batch (after a restart from the checkpoint) sees the
same input and state, so when batch N already has a committed attempt the replay writes nothing; when
an earlier attempt died half-way, the replay writes a fresh attempt beside it.  Nothing is ever
overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _committed_attempt(spark: SparkSession, fs, batch_dir) -> str | None:
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    attempts = sorted(s.getPath().toString() for s in fs.listStatus(batch_dir) if s.getPath().getName().startswith("attempt="))
    for attempt in attempts:
        if fs.exists(Path(attempt + "/_SUCCESS")):
            return attempt
    return None


def committed_versions(spark: SparkSession, root: str, after: int = -1) -> dict[int, str]:
    """Batch id -> path of its committed attempt, for every committed batch under root later than `after`."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return {}
    out = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch=") and int(name.split("=", 1)[1]) > after:
            attempt = _committed_attempt(spark, fs, status.getPath())
            if attempt is not None:
                out[int(name.split("=", 1)[1])] = attempt
    return dict(sorted(out.items()))


def write_batch_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Write batch `batch_id`'s version unless a committed one exists already."""
    spark = df.sparkSession
    fs, _ = _fs(spark, root)
    batch_dir = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/batch={batch_id}")
    if fs.exists(batch_dir) and _committed_attempt(spark, fs, batch_dir) is not None:
        return
    df.write.mode("errorifexists").parquet(f"{root}/batch={batch_id}/attempt={uuid.uuid4().hex}")
