"""Run analytics jobs over the outcomes log and the recorded metric points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from syncframe.operators import metrics, runs
from syncframe.sources.tables import read_table


def _outcomes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "outcomes")


def _points(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "metric_points")


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per run: counts per action, success and processed rates, duration."""
    s = runs.summarize_runs(_outcomes(spark, base))
    return s.select(
        "run_id", "total", "created", "updated", "skipped", "errors", "saved", "success_rate", "processed_rate", "duration_seconds"
    )


def run_summary_by_target(spark: SparkSession, base: str) -> DataFrame:
    """Per run and target system: counts per action, duration, and success rates."""
    s = runs.summarize_runs(_outcomes(spark, base), ["run_id", "target"])
    return s.select(
        "run_id", "target", "total", "created", "updated", "skipped", "errors", "saved", "success_rate", "processed_rate", "duration_seconds"
    )


def acceptance_gate(spark: SparkSession, base: str, target: float = 99.0) -> DataFrame:
    """Per run: does the success rate meet the acceptance target; band pass / warn / fail."""
    return runs.acceptance(runs.summarize_runs(_outcomes(spark, base)), target)


def errors_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Error outcomes counted by the first 50 characters of their message."""
    return runs.errors_by_type(_outcomes(spark, base))


def error_samples(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The first n error outcomes of each run with the run's full error count."""
    return runs.sample_errors(_outcomes(spark, base), n)


def run_progress(spark: SparkSession, base: str, every: int = 100) -> DataFrame:
    """Running progress of each run every `every` outcomes and at its end."""
    return runs.progress(_outcomes(spark, base), every)


def metric_counters(spark: SparkSession, base: str) -> DataFrame:
    """Signed counter sums per series (failed timings counted under `<name>_errors`)."""
    return metrics.counters(_points(spark, base))


def metric_stats(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics of timing and observed values per series."""
    return metrics.stats(_points(spark, base))


def metric_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Non-cumulative timing histogram per series."""
    return metrics.buckets(_points(spark, base))


def metric_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Nearest-rank p50, p90, p95, p99 of timing values per series."""
    return metrics.percentiles(_points(spark, base))


def metric_gauges(spark: SparkSession, base: str) -> DataFrame:
    """Current value of each gauge series."""
    return metrics.gauges(_points(spark, base))
