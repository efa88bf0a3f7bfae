"""The ledger of payments: what was sent, and what became of it, from one run to the next.

Landed pages show a payment only after the next landing, so runs in between would pay its bill again.  Every run
adds a folder of entries and none is ever changed; a payment's last word is what its entries say together.
"""

from __future__ import annotations

import zlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.functions.dates import date_lit
from syncframe.sources.tables import shared_dir

ENTRY = "payment_id string, bill_id string, amount decimal(18,2), process_date date, result string"
# Results in the order in which they replace each other: a payment is sent, then it fails or succeeds.
RESULTS = ["sent", "failed", "succeeded"]


def ledger_path(spark: SparkSession, base: str, out_dir: str | None = None) -> str:
    """Where the payments for the bills of a landing folder are recorded: under `out_dir` or the shared folder."""
    root = (out_dir or f"{shared_dir(spark)}/syncframe").rstrip("/")
    return f"{root}/payment_ledger/{zlib.crc32(base.rstrip('/').encode()):08x}"


def add_entries(entries: DataFrame, path: str, run_id: str) -> None:
    """Record payments or their results; a run that records again under its id fails."""
    columns = [c.split()[0] for c in ENTRY.split(", ")]
    entries.select(*columns).write.mode("errorifexists").parquet(f"{path}/run_id={run_id}")


def read_payments(spark: SparkSession, path: str) -> DataFrame:
    """One row per recorded payment with its latest result; none if nothing was recorded yet."""
    try:
        entries = spark.read.schema(f"{ENTRY}, run_id string").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        entries = spark.createDataFrame([], ENTRY)
    rank = F.array_position(F.array(*[F.lit(r) for r in RESULTS]), F.col("result"))
    last = entries.groupBy("payment_id").agg(F.max(F.struct(rank.alias("rank"), "result")).alias("last"), *[F.max(c).alias(c) for c in ("bill_id", "amount", "process_date")])
    return last.select("payment_id", "bill_id", "amount", "process_date", "last.result")


def payment_history(payments: DataFrame, as_of: str) -> DataFrame:
    """What a run on `as_of` has to know of each bill: failed payments so far, whether another day's payment stands,
    and whether this day's was sent already."""
    stands, today = F.col("result") != "failed", F.col("process_date") == date_lit(as_of)
    return payments.groupBy("bill_id").agg(
        F.count_if(~stands).alias("failed_payments"), F.bool_or(stands & ~today).alias("paid_before"), F.bool_or(stands & today).alias("sent_today")
    )
