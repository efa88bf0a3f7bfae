"""Incremental expense user sync from the HR employment change feed.

The employment feed is read as a stream.  Rows of one (employee number, company) have a change order: dated rows
beat undated ones, later change times beat earlier ones, and ties take the higher row_no.  So a change older than the
one already applied for its key is ignored, while undated and late rows are still compared.

Each micro-batch writes its latest row per key once, as the version `changes/batch=<id>`.  A replayed batch sees the
same input and finds its version already committed, so a restart from the checkpoint gives the same result as one
uninterrupted run.  The stream itself keeps no state: what was applied last is the table `current/batch=<id>`, one row
per key with its change order, into which each run merges the changes that came since.  A run thus reads the last such
table and its own batches, however many came before.  The plan is taken from it against the expense user snapshot.
The users after that plan are the next snapshot, a version named by the last batch it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.functions import change_time
from syncframe.operators.hr import EMP_KEY
from syncframe.plans.expense import EMPLOYMENT_COLS, USER_FIELDS, apply_user_plan, desired_users, plan_users
from syncframe.sources.tables import feed_stream, materialize, new_run_dir, read_table
from syncframe.streaming.versions import committed_versions, write_batch_version

ORDER_COLS = ["dated", "changed_us", "row_no"]


def with_change_order(rows: DataFrame) -> DataFrame:
    """Adds the change order: dated, changed_us (UTC microseconds, null when undated)."""
    changed = change_time("date_time_changed")
    return rows.withColumn("changed_us", F.unix_micros(changed)).withColumn("dated", F.col("changed_us").isNotNull())


def latest_change_per_key(rows: DataFrame) -> DataFrame:
    """One row per key: the latest by (dated, change time, row_no)."""
    if "changed_us" not in rows.columns:
        rows = with_change_order(rows)
    order = F.struct(*ORDER_COLS)
    rest = [c for c in rows.columns if c not in EMP_KEY]
    return rows.groupBy(*EMP_KEY).agg(F.max_by(F.struct(*rest), order).alias("_r")).select(*EMP_KEY, "_r.*")


def applied_rows(spark: SparkSession, root: str, schema) -> DataFrame:
    """The latest applied row per key: the last merged table with all changes since, merged again."""
    merged = committed_versions(spark, f"{root}/current")
    last = max(merged, default=-1)
    changes = committed_versions(spark, f"{root}/changes", after=last)
    if changes:
        paths = [*changes.values(), *([merged[last]] if merged else [])]
        write_batch_version(latest_change_per_key(spark.read.schema(schema).parquet(*paths)), f"{root}/current", max(changes))
        merged = committed_versions(spark, f"{root}/current", after=last)
    return spark.read.schema(schema).parquet(merged[max(merged)]) if merged else spark.createDataFrame([], schema)


def change_stream_sync(
    spark: SparkSession,
    base: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the change feed to its end (available-now trigger) and return the resulting plan.

    `base` holds the feed files (`employment*.parquet`) with person and expense_target.  `state_dir`
    holds the stream checkpoint, the change versions, the merged changes and the user snapshots (`snapshots/batch=<id>`); pass the
    same folder to resume a stopped run or to pick up files that arrived since.
    """
    root = state_dir or new_run_dir(spark, "change_stream_sync")
    feed = feed_stream(spark, base, "employment", files_per_batch).select(*EMPLOYMENT_COLS)
    ordered = with_change_order(feed)

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        write_batch_version(latest_change_per_key(batch), f"{root}/changes", batch_id)

    query = (
        ordered.writeStream.foreachBatch(write_changes)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    current = applied_rows(spark, root, ordered.schema).select(*EMPLOYMENT_COLS)
    target = read_table(spark, base, "expense_target")
    plan = plan_users(desired_users(current, read_table(spark, base, "person")), target)
    plan = materialize(plan.select(*EMP_KEY, "action", "target_id", *USER_FIELDS), f"{new_run_dir(spark, 'plans', root)}/plan")
    batches = committed_versions(spark, f"{root}/current")
    if batches:
        write_batch_version(apply_user_plan(target, plan).drop("target_id"), f"{root}/snapshots", max(batches))
    return plan.select(*EMP_KEY, "email", "action", "target_id")
