"""Reading the landed Parquet tables and locating the shared output folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One landed table, `<base>/<name>.parquet`."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def feed_path(base: str, name: str) -> str:
    """All of a feed: `<base>/<name>*.parquet`, each a file or a folder of files."""
    return f"{base.rstrip('/')}/{name}*.parquet"


def feed_schema(spark: SparkSession, base: str, name: str):
    """Schema of a feed landed as one or more files or folders."""
    return spark.read.parquet(feed_path(base, name)).schema


def feed_stream(spark: SparkSession, base: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A feed read as a stream in batches of `files_per_batch` files, or else of about 256 MB.

    Every batch costs a round of tasks, so many small files share one.
    """
    most = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", 256 << 20)
    return spark.readStream.schema(feed_schema(spark, base, name)).option(*most).parquet(feed_path(base, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`; every job writes under it and
    checkpoints into it.

    On a cluster the setting must be present (a folder every executor can reach).  Only a
    session with a `local` master, where the driver's machine is the whole cluster, gets a
    fresh folder of its own when the setting is missing.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
        path = tempfile.mkdtemp(prefix="syncframe-")
        spark.conf.set("spark.checkpoint.dir", path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str, out_dir: str | None = None, run_id: str | None = None) -> str:
    """A fresh folder for one run of a job, or the folder of the run `run_id`, under `out_dir` or the shared folder."""
    root = (out_dir or f"{shared_dir(spark)}/syncframe").rstrip("/")
    return f"{root}/{job}/run={run_id or uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back: the lineage is cut and a lost executor
    costs only a re-read of the written files, not a recomputation of the whole plan."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
