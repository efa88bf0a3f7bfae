"""Run outcome analytics: summaries, acceptance, error breakdowns, progress and samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncframe.functions import trimmed_lower
from syncframe.operators.keys import first_n_per_group, join_unique, running_totals

# Action spellings read as each outcome class.
ACTION_CLASSES = {
    "created": ["create", "created"],
    "updated": ["update", "updated"],
    "skipped": ["skip", "skipped", "unchanged", "terminated_skip"],
    "errors": ["error", "failed"],
    "saved": ["saved"],
}


def action_class(action: str | Column = "action") -> Column:
    """created / updated / skipped / errors / saved, or null for other spellings."""
    a = trimmed_lower(action)
    out = F.lit(None).cast("string")
    for cls, spellings in reversed(list(ACTION_CLASSES.items())):
        out = F.when(a.isin(spellings), F.lit(cls)).otherwise(out)
    return out


def _counts(cls: Column) -> list[Column]:
    return [F.count_if(cls == c).alias(c) for c in ACTION_CLASSES]


def summarize_runs(outcomes: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per run: total, counts per action class, success and processed rates, duration."""
    by = by or ["run_id"]
    cls = action_class("action")
    agg = outcomes.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"),
        *_counts(cls),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
    )
    return agg.select(
        *by,
        "total",
        *ACTION_CLASSES.keys(),
        F.when(F.col("total") > 0, 100.0 * (F.col("total") - F.col("errors")) / F.col("total")).otherwise(F.lit(100.0)).alias("success_rate"),
        F.when(
            F.col("total") > 0, (F.col("created") + F.col("updated") + F.col("skipped")) / F.col("total")
        ).otherwise(F.lit(0.0)).alias("processed_rate"),
        (F.timestamp_diff("MICROSECOND", F.col("_first"), F.col("_last")) / 1e6).alias("duration_seconds"),
    )


def acceptance(summary: DataFrame, target: float = 99.0) -> DataFrame:
    """passed when the unrounded success rate reaches the target; bands at 99 and 90."""
    rate = F.col("success_rate")
    band = F.when(rate >= 99, "pass").when(rate >= 90, "warn").otherwise("fail")
    return summary.select("run_id", "success_rate", (rate >= F.lit(float(target))).alias("passed"), band.alias("band"))


def error_rows(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(action_class("action") == "errors")


def error_type(message: str | Column = "message") -> Column:
    """First 50 characters of the message, `unknown` when it is null or blank."""
    m = F.col(message) if isinstance(message, str) else message
    return F.when(m.isNull() | (F.trim(m) == ""), F.lit("unknown")).otherwise(F.substring(m, 1, 50))


def errors_by_type(outcomes: DataFrame) -> DataFrame:
    return error_rows(outcomes).groupBy(error_type().alias("error_type")).agg(F.count(F.lit(1)).alias("errors"))


def sample_errors(outcomes: DataFrame, n: int = 10) -> DataFrame:
    """First n error rows per run by (ts, row_no), with the run's full error count."""
    errs = error_rows(outcomes).select("run_id", "ts", "row_no", "message")
    counts = errs.groupBy("run_id").agg(F.count(F.lit(1)).alias("error_count"))
    first = first_n_per_group(errs, ["run_id"], ["ts", "row_no"], n)
    return first.join(counts, "run_id").select(
        "run_id", F.col("rank").cast("int").alias("rank"), "row_no", "message", "error_count"
    )


def progress(outcomes: DataFrame, every: int = 100) -> DataFrame:
    """Running saved / skipped / error counts at every `every`-th outcome of a run and at its end."""
    cls = action_class("action")
    x = outcomes.select(
        "run_id",
        "ts",
        "row_no",
        cls.isin("created", "updated", "saved").cast("long").alias("is_saved"),
        (cls == "skipped").cast("long").alias("is_skipped"),
        (cls == "errors").cast("long").alias("is_error"),
    )
    totals = x.groupBy("run_id").agg(F.count(F.lit(1)).alias("_total"))
    run = running_totals(x, ["run_id"], ["ts", "row_no"], {"saved": "is_saved", "skipped": "is_skipped", "errors": "is_error"})
    run = join_unique(run, totals, ["run_id"], "inner")
    keep = (F.col("position") % every == 0) | (F.col("position") == F.col("_total"))
    return run.where(keep).select(
        "run_id",
        F.col("position").cast("long").alias("position"),
        F.col("saved").cast("long").alias("saved"),
        F.col("skipped").cast("long").alias("skipped"),
        F.col("errors").cast("long").alias("errors"),
        (100.0 * F.col("position") / F.col("_total")).alias("percent"),
    )
