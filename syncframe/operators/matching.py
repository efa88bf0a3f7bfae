"""Entity matching on ranked keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncframe.operators.keys import join_unique

# Prefix of the stand-in keys given to rows whose match key is blank; no real key starts with it.
NO_KEY_PREFIX = "\u0001nokey:"


def spread_blank_key(key: Column, unique: Column) -> Column:
    """The key, or a unique never-matching stand-in when it is null.

    Rows without a key then hash across all partitions instead of piling into the one
    partition that null keys would share in a shuffle join.
    """
    return F.coalesce(key, F.concat(F.lit(NO_KEY_PREFIX), unique.cast("string")))


def join_on_key(left: DataFrame, right: DataFrame, key: str, unique: str) -> DataFrame:
    """Left join to a lookup with one row per `key`, where many rows of the left side may have none.

    Rows without a key are told apart by `unique`, so they spread over all tasks instead of meeting in one.
    """
    spread = left.withColumn("_k", spread_blank_key(F.col(key).cast("string"), F.col(unique)))
    return join_unique(spread, right.withColumnRenamed(key, "_k"), ["_k"]).drop("_k")


def match_cascade(
    source: DataFrame,
    targets: DataFrame,
    keys: Sequence[tuple[str, Column, Column]],
    unique: str,
    target_id: str = "target_id",
    order: Sequence[str] = ("page_no", "position"),
) -> DataFrame:
    """Match each source row on ranked keys; the first key that hits wins.

    `keys` is a list of (name, source key expression, target key expression); blank keys never
    match.  For each key the targets are reduced to one row per key (the last by `order`) and
    joined with a separate left equi-join, never an OR of conditions.  Adds `target_id` and
    `matched_on` (the winning key's name).
    """
    x = source
    ids, names = [], []
    for i, (name, skey, tkey) in enumerate(keys):
        t = targets.select(tkey.alias("_k"), F.col(target_id).alias("_id"), *order).where(F.col("_k").isNotNull())
        t = t.groupBy("_k").agg(F.max_by("_id", F.struct(*order)).alias(f"_id{i}"))
        x = join_unique(x.withColumn("_k", spread_blank_key(skey, F.col(unique))), t, ["_k"]).drop("_k")
        ids.append(F.col(f"_id{i}"))
        names.append((name, F.col(f"_id{i}")))
    matched_on = F.lit(None).cast("string")
    for name, c in reversed(names):
        matched_on = F.when(c.isNotNull(), F.lit(name)).otherwise(matched_on)
    x = x.withColumn("target_id", F.coalesce(*ids)).withColumn("matched_on", matched_on)
    return x.drop(*[f"_id{i}" for i in range(len(keys))])
