"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncframe.sources.tables import materialize, new_run_dir


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in the links (columns a and b, non-null longs), in any direction.

    Every round maps each id to the smallest id it is linked with and redraws the links between those, which
    at least halves the ids that still have links.  The component is one of its ids, not always the smallest.
    Links of an id to itself only name it.  All tables are written to the shared folder, so a lost executor
    costs no more than the round at hand.
    """
    folder = new_run_dir(links.sparkSession, "components")
    links = materialize(links.select("a", "b").distinct(), f"{folder}/links")
    steps = []
    while True:
        both = links.union(links.select(F.col("b"), F.col("a")))
        nearest = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("to"))
        nearest = materialize(nearest, f"{folder}/nearest-{len(steps)}")
        steps.append(nearest)
        redrawn = links.join(nearest.select(F.col("id").alias("a"), F.col("to").alias("x")), "a").join(nearest.select(F.col("id").alias("b"), F.col("to").alias("y")), "b")
        links = redrawn.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        links = materialize(links, f"{folder}/links-{len(steps)}")
        if links.isEmpty():
            break
    found = steps[0].withColumnRenamed("to", "component")
    for step in steps[1:]:
        moved = step.select(F.col("id").alias("component"), "to")
        found = found.join(moved, "component", "left").select("id", F.coalesce("to", "component").alias("component"))
    return found
