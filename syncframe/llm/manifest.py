"""A Merkle tree over the records of a dataset, whose root changes if any record does.

Records are the leaves, ranked by key within their group.  Every node is labelled with the interval of leaf ranks
that it covers, so an ancestor is a node of a higher level whose interval contains the own one, and it lies in the
level's bucket of that rank.  Ancestors are attached from the top down, a level at a time, by joins on those
buckets; the siblings on the way are what remains of a parent's interval without the own one.

    digest   sha256 in lowercase hex of its inputs, one after the other
    node     digest of up to `fanout` consecutive nodes of the level below, of one group
    root     digest of the groups' top nodes, in order of the group
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncframe.operators.keys import running_totals
from syncframe.sources.tables import materialize, new_run_dir

#: Siblings on the way to the root, the lowest first: texts of the digests before and after the own one.
PATH = "array<struct<before:string,after:string>>"


def record_digest(*columns: Column) -> Column:
    """Digest of a record's values: `-` for null, else the UTF-8 length, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on the way, level by level from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _path_below(parts: Column, lo: Column, above: Column) -> Column:
    """The way of the child that starts at `lo`, from its parent's `parts` and the parent's own way."""
    join = lambda keep: F.array_join(F.transform(F.filter(parts, keep), lambda x: x["digest"]), "")
    own = F.struct(join(lambda x: x["lo"] < lo).alias("before"), join(lambda x: x["lo"] > lo).alias("after"))
    return F.concat(F.array(own).cast(PATH), above)


def _parents(nodes: DataFrame, level: int, fanout: int) -> DataFrame:
    """The next level: nodes over `fanout` consecutive ones, of groups that still have several."""
    parts = F.sort_array(F.collect_list(F.struct("lo", "digest")))
    out = nodes.where("hi - lo < size").groupBy("group", "size", F.expr(f"lo div {fanout**level}").alias("bucket"))
    out = out.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), parts.alias("parts"))
    return out.withColumn("digest", _joined("parts"))


def _joined(parts: str) -> Column:
    return F.sha2(F.array_join(F.transform(parts, lambda x: x["digest"]), ""), 256)


def merkle_proofs(leaves: DataFrame, group: str = "lang", key: str = "doc_id", fanout: int = 8) -> DataFrame:
    """The tree's root and, for every leaf, its way there.

    `leaves` has the columns `group`, `key` and `leaf` (see record_digest), and any others.  Returns all of them with
    subroot (the top node of the leaf's group), root, and path (see PATH), which replace columns of these names.  A single leaf is its group's top node; of a
    level's last nodes fewer than `fanout`, even one, make a node.  Null groups and keys come first, texts in byte
    order; records with equal keys are ranked by digest.  No leaves give no rows.
    """
    out = new_run_dir(leaves.sparkSession, "manifest")
    columns = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    row = leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("")).alias("group"),
        F.col(f"`{key}`").alias("key"),
        F.col("leaf").alias("digest"),
        F.struct(*[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(columns)]).alias("row"),
    )
    ranked = running_totals(materialize(row, f"{out}/leaves"), ["group"], ["key", "digest"])
    sizes = ranked.groupBy("group").agg(F.max("position").alias("size"))
    nodes = ranked.join(sizes, "group").select("group", "size", (F.col("position") - 1).alias("lo"), F.col("position").alias("hi"), "digest", "row")
    levels = [materialize(nodes, f"{out}/level=0")]
    largest = levels[0].agg(F.coalesce(F.max("size"), F.lit(0))).first()[0]
    while fanout ** (len(levels) - 1) < largest:
        levels.append(materialize(_parents(levels[-1], len(levels), fanout), f"{out}/level={len(levels)}"))

    # The groups' top nodes meet here: the root is made of them, and every proof holds all the others.
    tops = reduce(DataFrame.unionByName, [level.where("hi - lo = size").select("group", "digest") for level in levels])
    root = tops.agg(F.sort_array(F.collect_list(F.struct(F.col("group").alias("lo"), "digest"))).alias("parts"))
    root = root.select("parts", _joined("parts").alias("root"), F.explode("parts").alias("top"))
    root = root.select(F.col("top.lo").alias("group"), F.col("top.digest").alias("subroot"), "root", _path_below(F.col("parts"), F.col("top.lo"), F.array().cast(PATH)).alias("path"))
    root = materialize(root, f"{out}/root")

    above = None
    for number in range(len(levels) - 1, -1, -1):
        level = levels[number]
        found = level.where("hi - lo = size").join(root, "group")
        if above is not None:
            parents = above.select("group", F.col("bucket").alias("within"), F.col("lo").alias("from"), F.col("hi").alias("to"), F.col("parts").alias("siblings"), "subroot", "root", F.col("path").alias("above"))
            inner = level.where("hi - lo < size").withColumn("within", F.expr(f"lo div {fanout ** (number + 1)}"))
            inner = inner.join(parents, ["group", "within"]).where("from <= lo and hi <= to")
            inner = inner.withColumn("path", _path_below(F.col("siblings"), F.col("lo"), F.col("above")))
            found = found.unionByName(inner.select(found.columns))
        above = found
    return above.select(*[F.col(f"row.c{k}").alias(c) for k, c in enumerate(columns)], "subroot", "root", "path")
