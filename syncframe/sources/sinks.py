"""Sinks: the outbox of payloads, versioned snapshots, outcome logs and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_outbox(payloads: DataFrame, path: str) -> None:
    """One JSON line per payload, partitioned by run, target and action.

    `payloads` holds run_id, target, action, key and payload (JSON text).  The outbox stands
    in for the POST / PUT / PATCH calls; a run writes its own run_id partition only.
    """
    payloads.select("run_id", "target", "action", "key", "payload").write.mode("append").partitionBy(
        "run_id", "target", "action"
    ).json(path)


def write_version(df: DataFrame, root: str, version: str) -> str:
    """Write a snapshot as a new version folder `<root>/version=<version>`; never overwrites."""
    path = f"{root.rstrip('/')}/version={version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row, fields quoted with double quotes when needed, UTF-8.  Values are written
    as given: Spark would otherwise trim their leading and trailing white space."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark, path: str) -> DataFrame:
    """A CSV file with a header row read as text columns; quoted fields may span lines."""
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def outcome_rows(plan: DataFrame, run_id: str, target: str, key: str, message: str = "reason") -> DataFrame:
    """Plan rows as run outcomes: one row per entity with its action and message."""
    return plan.select(
        F.lit(run_id).alias("run_id"),
        F.lit(target).alias("target"),
        (F.col("action") != "error").alias("success"),
        F.col("action"),
        F.col(key).cast("string").alias("entity_id"),
        F.col(message).alias("message"),
        F.current_timestamp().alias("ts"),
    )
