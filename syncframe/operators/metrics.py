"""Metric analytics over recorded metric points: counters, statistics, histograms, percentiles, gauges.

A series is the metric name, followed when it has tags by `{k=v,...}` with tags sorted by key.
Order statistics narrow down the range that holds a value (see `values_at`), so no series is ever sorted whole.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncframe.operators.keys import join_unique, running_totals
from syncframe.sources.tables import materialize, new_run_dir

# Default histogram bucket bounds, as written in bucket labels.
DEFAULT_BOUNDS = [0.01, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 10]
PERCENTILES = [50, 90, 95, 99]


def series_name(name: str | Column = "name", tags: str | Column = "tags") -> Column:
    name = F.col(name) if isinstance(name, str) else name
    tags = F.col(tags) if isinstance(tags, str) else tags
    pairs = F.transform(F.array_sort(F.map_entries(tags)), lambda e: F.concat(e["key"], F.lit("="), e["value"]))
    suffix = F.when(F.coalesce(F.size(tags), F.lit(0)) > 0, F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}")))
    return F.concat(name, F.coalesce(suffix, F.lit("")))


def counters(points: DataFrame) -> DataFrame:
    """Signed sum per counter series; each failed timing adds 1 to `<name>_errors` with the same tags."""
    c = points.where(F.col("kind") == "counter").select(series_name().alias("series"), F.col("value"))
    e = points.where((F.col("kind") == "timing") & F.coalesce("failed", F.lit(False))).select(
        series_name(F.concat(F.col("name"), F.lit("_errors"))).alias("series"), F.lit(1.0).alias("value")
    )
    return c.unionByName(e).groupBy("series").agg(F.sum("value").alias("value"))


def observed(points: DataFrame, kinds: Sequence[str]) -> DataFrame:
    return points.where(F.col("kind").isin(list(kinds)) & ~F.isnan("value") & F.col("value").isNotNull()).select(
        series_name().alias("series"), "value"
    )


def values_at(values: DataFrame, wanted: DataFrame, near: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """The value at each wanted (series, position) of a series in ascending order, exactly.

    Approximate quantiles closely around the fractions `near` cut each series into ranges.  Counting the ranges tells
    which of them hold the wanted positions, and only their values are put in order, equal ones as one.  Where `near`
    names the wanted fractions, that is about one value in `accuracy`; otherwise it is more, with the same result.
    """
    around = sorted({min(max(f + d / accuracy, 0.0), 1.0) for f in near for d in (-2, 2)})
    cuts = values.groupBy("series").agg(F.percentile_approx("value", around, accuracy).alias("cuts"))
    # A value's range is the number of cuts below it.
    below = sum(((F.col("value") > F.col("cuts")[i]).cast("int") for i in range(len(around))), F.lit(0))
    ranged = join_unique(values, cuts, ["series"]).select("series", "value", below.alias("range"))
    before = F.sum("n").over(Window.partitionBy("series").orderBy("range")) - F.col("n")
    sizes = ranged.groupBy("series", "range").agg(F.count(F.lit(1)).alias("n")).withColumn("before", before)
    inside = (F.col("position") > F.col("before")) & (F.col("position") <= F.col("before") + F.col("n"))
    places = wanted.join(sizes, "series").where(inside)
    places = materialize(places.drop("n"), f"{new_run_dir(values.sparkSession, 'order_statistics')}/places")
    counted = ranged.join(places.select("series", "range").distinct(), ["series", "range"], "left_semi")
    counted = counted.groupBy("series", "range", "value").agg(F.count(F.lit(1)).alias("n"))
    ordered = running_totals(counted, ["series", "range"], ["value"], {"upto": "n"}).drop("position")
    place = F.col("position") - F.col("before")
    found = ordered.join(places, ["series", "range"]).where((place <= F.col("upto")) & (place > F.col("upto") - F.col("n")))
    return found.select(*wanted.columns, "value")


def stats(points: DataFrame) -> DataFrame:
    """count, sum, mean, median, min, max, sample stddev (0 below two values) of timing and observe values;
    all but count and sum rounded half-even to 6 places."""
    v = observed(points, ["timing", "observe"])
    basic = v.groupBy("series").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("value").alias("sum"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.stddev_samp("value").alias("sd"),
    )
    # Median: the middle value, or the mean of the two middle values for an even count.
    lo = F.floor((F.col("count") + 1) / 2).cast("long")
    hi = F.floor(F.col("count") / 2 + 1).cast("long")
    wanted = basic.select("series", F.array(lo, hi).alias("p")).select("series", F.explode(F.array_distinct("p")).alias("position"))
    mids = values_at(v, wanted, [0.5]).groupBy("series").agg(F.avg("value").alias("median"))
    x = basic.join(mids, "series", "left")
    return x.select(
        "series",
        "count",
        "sum",
        F.bround(F.col("mean"), 6).alias("mean"),
        F.bround(F.col("median"), 6).alias("median"),
        F.bround(F.col("min"), 6).alias("min"),
        F.bround(F.col("max"), 6).alias("max"),
        F.bround(F.when(F.col("count") >= 2, F.col("sd")).otherwise(F.lit(0.0)), 6).alias("stddev"),
    )


def percentiles(points: DataFrame, ps: Sequence[int] = PERCENTILES) -> DataFrame:
    """pP = sorted[min(floor(n * P / 100), n - 1)] (zero-based) of timing values per series."""
    v = observed(points, ["timing"])
    n = v.groupBy("series").agg(F.count(F.lit(1)).alias("n"))
    wanted = n.select(
        "series",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f"p{p}").alias("label"), (F.least(F.floor(F.col("n") * p / 100), F.col("n") - 1) + 1).cast("long").alias("position"))
                    for p in ps
                ]
            )
        ).alias("w"),
    ).select("series", "w.label", "w.position")
    got = values_at(v, wanted, [p / 100 for p in ps])
    return got.groupBy("series").pivot("label", [f"p{p}" for p in ps]).agg(F.first("value"))


def bound_label(b: float) -> str:
    return f"le_{b}"


def buckets(points: DataFrame, bounds: Sequence[float] = DEFAULT_BOUNDS) -> DataFrame:
    """Non-cumulative histogram: each value counts once, in the first bound b with value <= b; le_inf is the total.
    Every bucket of every series is reported, zeros included."""
    v = observed(points, ["timing"])
    label = F.lit("le_inf_only")
    for b in reversed(list(bounds)):
        label = F.when(F.col("value") <= F.lit(float(b)), F.lit(bound_label(b))).otherwise(label)
    counts = v.groupBy("series", label.alias("bucket")).agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("series").agg(F.sum("count").alias("total"))
    names = [bound_label(b) for b in bounds]
    grid = totals.select("series", "total", F.explode(F.array(*[F.lit(n) for n in names] + [F.lit("le_inf")])).alias("bucket"))
    x = grid.join(counts, ["series", "bucket"], "left")
    return x.select(
        "series",
        "bucket",
        F.when(F.col("bucket") == "le_inf", F.col("total")).otherwise(F.coalesce("count", F.lit(0))).cast("long").alias("count"),
    )


def gauges(points: DataFrame) -> DataFrame:
    """The last gauge_set value (0 when none) plus later increments minus later decrements, per series."""
    g = points.where(F.col("kind").isin("gauge_set", "gauge_inc", "gauge_dec")).select(
        series_name().alias("series"), "kind", "value", F.struct("ts", "row_no").alias("at")
    )
    last_set = g.where(F.col("kind") == "gauge_set").groupBy("series").agg(
        F.max_by("value", "at").alias("set_value"), F.max("at").alias("set_at")
    )
    x = join_unique(g, last_set, ["series"])
    after = F.col("set_at").isNull() | (F.col("at") > F.col("set_at"))
    delta = F.when(after & (F.col("kind") == "gauge_inc"), F.col("value")).when(after & (F.col("kind") == "gauge_dec"), -F.col("value"))
    return x.groupBy("series").agg(
        (F.coalesce(F.first("set_value", ignorenulls=True), F.lit(0.0)) + F.coalesce(F.sum(delta), F.lit(0.0))).alias("value")
    )
