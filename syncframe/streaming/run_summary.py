"""Live run summaries from the outcomes log read as a stream.

A streaming aggregation keeps the counts per (run_id, UTC day of ts) in the state store and, in
update mode, emits each micro-batch the current counts of every (run, day) it touched.  Those
updates are written as the version `updates/batch=<id>`; the current summary is the newest
update of each (run, day).  There is no watermark: a row that arrives days after its run still
adds to its day.  A replayed batch finds its version already committed and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from syncframe.operators.runs import ACTION_CLASSES, action_class
from syncframe.sources.tables import feed_stream, new_run_dir
from syncframe.streaming.versions import committed_versions, write_batch_version

COUNTS = ["total", *ACTION_CLASSES.keys()]
_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: str | Column, zoned: bool = True) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone.

    A zoned timestamp is an instant; a timestamp without zone holds UTC wall time as landed.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    if not zoned:
        return F.to_date(ts)
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def counts_per_run_day(outcomes: DataFrame) -> DataFrame:
    cls = action_class("action")
    zoned = not isinstance(outcomes.schema["ts"].dataType, TimestampNTZType)
    return outcomes.groupBy("run_id", utc_day("ts", zoned).alias("day")).agg(
        F.count(F.lit(1)).alias("total"), *[F.count_if(cls == c).alias(c) for c in ACTION_CLASSES]
    )


def with_rate(counts: DataFrame) -> DataFrame:
    return counts.select(
        "run_id",
        "day",
        *[F.col(c).cast("long").alias(c) for c in ["total", "created", "updated", "skipped", "errors"]],
        (100.0 * (F.col("total") - F.col("errors")) / F.col("total")).alias("success_rate"),
    )


def current_counts(spark: SparkSession, updates_root: str, schema) -> DataFrame:
    """The newest update of each (run, day) over every committed version."""
    versions = committed_versions(spark, updates_root)
    if not versions:
        return spark.createDataFrame([], schema)
    u = spark.read.schema(schema).parquet(*versions.values()).withColumn(
        "_batch", F.regexp_extract(F.col("_metadata.file_path"), r"batch=([0-9]+)", 1).cast("long")
    )
    return u.groupBy("run_id", "day").agg(F.max_by(F.struct(*COUNTS), "_batch").alias("c")).select("run_id", "day", "c.*")


def run_summary_stream(spark: SparkSession, base: str, state_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per (run_id, UTC day): outcome counts and success rate, kept current batch by batch.

    `state_dir` holds the checkpoint (with the aggregation state) and the update versions; pass the
    same folder to resume or to take in outcome files that arrived since.
    """
    root = state_dir or new_run_dir(spark, "run_summary_stream")
    counts = counts_per_run_day(feed_stream(spark, base, "outcomes", files_per_batch).select("run_id", "action", "ts"))
    updates_root = f"{root}/updates"

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        write_batch_version(batch, updates_root, batch_id)

    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return with_rate(current_counts(spark, updates_root, counts.schema))
