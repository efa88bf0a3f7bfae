"""Keyed row selection and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncframe.functions import nonblank
from syncframe.sources.tables import materialize, new_run_dir


def pick_per_key(df: DataFrame, keys: Sequence[str], keep: str = "first", order: str = "row_no") -> DataFrame:
    """One row per key: the lowest `order` for keep='first', the highest for keep='last'.

    Written as an aggregate (min_by / max_by) rather than a row_number window, so each
    task reduces its rows per key before the shuffle and a hot key never lands whole in
    one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    pick = F.min_by if keep == "first" else F.max_by
    return df.groupBy(*keys).agg(pick(F.struct(*rest), F.col(order)).alias("_row")).select(*keys, "_row.*")


def usable_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all non-blank (a blank key never matches)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & nonblank(k)
    return df.where(cond)


def bounded_broadcast(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Broadcast hint only when the table is proven to hold at most `max_rows` rows.

    The bound is checked with a limited count (each task stops after max_rows + 1 rows);
    above it the join is left to the shuffle join that AQE picks.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def first_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str], n: int, salt_buckets: int = 64) -> DataFrame:
    """The first `n` rows of each group by `order`, with `rank` 1..n.

    Two-step top-n: rows are first ranked inside (group, salt) buckets, where the salt is a hash
    of the ordering columns, and only each bucket's first n survive; the final rank then runs
    on at most salt_buckets * n rows per group.  A group holding a third of the table is
    therefore cut down by many tasks before any single task sees it.
    """
    from pyspark.sql import Window

    group, order = list(group), list(order)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= n).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= n)


def running_totals(
    df: DataFrame, group: Sequence[str], order: Sequence[str], sums: dict[str, object] | None = None, blocks: int | None = None
) -> DataFrame:
    """Adds `position` (1-based rank inside its group by `order`, which must be a total order)
    and running sums of the `sums` columns up to and including each row.

    The table is range-partitioned on (group, order) into ordered blocks; each block computes
    local running values, and a small per-(group, block) table of block totals supplies the
    offsets.  No group, however large, is ever sorted inside a single task.
    """
    from pyspark.sql import Window

    group, order = list(group), list(order)
    sums = dict(sums or {})
    n_blocks = blocks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_blocks, *group, *order).withColumn("_blk", F.spark_partition_id())
    for name, expr in sums.items():
        ranged = ranged.withColumn(f"_v_{name}", F.coalesce((F.col(expr) if isinstance(expr, str) else expr).cast("long"), F.lit(0)))
    # Both uses below need the same block borders, so the blocks are written once.
    ranged = materialize(ranged, f"{new_run_dir(df.sparkSession, 'running_totals')}/blocks")
    wl = Window.partitionBy(*group, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_pos", F.count(F.lit(1)).over(wl))
    for name in sums:
        local = local.withColumn(f"_l_{name}", F.sum(f"_v_{name}").over(wl))
    per_block = ranged.groupBy(*group, "_blk").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_v_{name}").alias(f"_s_{name}") for name in sums]
    )
    wb = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        *group,
        "_blk",
        F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_off_pos"),
        *[F.coalesce(F.sum(f"_s_{name}").over(wb), F.lit(0)).alias(f"_off_{name}") for name in sums],
    )
    out = local.join(offsets, [*group, "_blk"], "inner").withColumn("position", F.col("_pos") + F.col("_off_pos"))
    for name in sums:
        out = out.withColumn(name, F.col(f"_l_{name}") + F.col(f"_off_{name}"))
    drop = ["_blk", "_pos", "_off_pos"] + [f"_{p}_{name}" for name in sums for p in ("v", "l", "off")]
    return out.drop(*drop)


def join_unique(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Join a large left side, whose join keys may be hot, to a right side with at most one row per key.

    The right side is written first.  Spark then knows its real size and broadcasts it if it is small; if not,
    both sides are shuffled for this join alone, which lets adaptive execution split the partitions of hot and
    null keys.  A right side that still had the partitioning of its own aggregate would prevent that.
    """
    lookup = materialize(right, f"{new_run_dir(right.sparkSession, 'lookups')}/lookup")
    return left.join(lookup, list(on), how)
