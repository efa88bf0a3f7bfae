"""Near-duplicate vectors: an exact range join in a metric space.

On unit vectors a cosine bound is a bound on Euclidean distance.  Some vectors of each label serve as pivots,
and every vector belongs to the cell of its nearest pivot.  By the triangle inequality a partner in another
cell can only exist within that bound of the border between the two, so vectors near a border are copied to
the cell beyond it.  Every cell then finds all partners of its own vectors by itself.  Equal vectors are
joined once and counted as often as they occur.  Rows find the result of their vector by 128 bits of hashes,
which among 10 billion different vectors coincide with a chance below 1 in 10^18.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm.graph import components
from syncframe.sources.tables import materialize, new_run_dir, read_table

_BLOCK = 512


def _unit(column: pa.Array) -> np.ndarray:
    """The vectors of a list column as rows of length one, in double precision."""
    rows = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    rows /= np.sqrt((rows * rows).sum(1, keepdims=True))
    return rows


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2 - 2 * (a @ b.T)))


def _join_cell(table: pa.Table, least: float) -> pa.Table:
    """Links of a cell's own vectors (n_links) and, for all of its vectors, one they are connected with.

    Only own vectors look for partners: two vectors from beyond the border meet in the cell of either.
    """
    ids, copies, own = (table[c].to_numpy() for c in ("id", "copies", "own"))
    unit = _unit(table["v"].combine_chunks())
    links = np.zeros(len(ids), np.int64)
    paired = np.zeros(len(ids), bool)
    mine = np.flatnonzero(own)
    for at in range(0, len(mine), _BLOCK):
        rows = mine[at : at + _BLOCK]
        linked = unit[rows] @ unit.T >= least
        linked[np.arange(len(rows)), rows] = True
        links[rows] = linked @ copies - 1
        paired |= linked[links[rows] >= copies[rows]].any(0)  # those with a partner that isn't a copy
    group = np.arange(len(ids))
    waiting = np.flatnonzero(paired)
    while len(waiting):
        first, front, waiting = waiting[0], waiting[:1], waiting[1:]
        while len(front) and len(waiting):
            met = np.zeros(len(waiting), bool)
            for at in range(0, len(front), _BLOCK):
                met |= (unit[front[at : at + _BLOCK]] @ unit[waiting].T >= least).any(0)
            front, waiting = waiting[met], waiting[~met]
            group[front] = first
    return pa.table({"id": ids, "n_links": pa.array(links, mask=~own), "linked": ids[group]})


def embedding_components(vectors: DataFrame, min_cosine: float = 0.93, cell_rows: int = 4096) -> DataFrame:
    """Group vectors of equal label whose cosine is at least `min_cosine`.

    `vectors` has vec_id, embedding (an array of floats) and label.  Returns vec_id, n_links (other vectors
    linked directly), component_id (smallest vec_id that links reach, itself included) and kept (whether it
    is that one).  A vector without a label, or that is null, empty, zero or holds a null or non-finite
    component, links with nothing.  So do vectors of different lengths.  There is one pivot for every
    `cell_rows` vectors of a label.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "embeddings")
    # Floats are moved as they are, half as large as doubles; all computing is in double precision.
    kind = "array<float>" if vectors.select("embedding").dtypes[0][1] == "array<float>" else "array<double>"
    vectors = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind).alias("v"), F.col("label").cast("string").alias("label"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("v", lambda x: x != 0)
    vectors = vectors.withColumn("space", F.concat_ws(":", F.size("v").cast("string"), "label"))
    hashes = F.struct(F.xxhash64("space", "v"), F.xxhash64(F.lit(1), "space", "v"))
    distinct = vectors.where(usable).groupBy("space", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = materialize(distinct.withColumn("hashes", hashes), f"{folder}/distinct")

    # The vectors with the smallest hashes are pivots; their number follows the size of each label.
    share = F.lit(2.0**64 / cell_rows)
    pivots = distinct.where(F.xxhash64("id").cast("double") + 2.0**63 < share).select("space", "v").toPandas()
    places = {s: np.array(g["v"].tolist(), np.float64) for s, g in pivots.groupby("space")}
    places = {s: p / np.sqrt((p * p).sum(1, keepdims=True)) for s, p in places.items()}
    reach = float(np.sqrt(2 - 2 * min_cosine)) + 1e-9

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces = np.array(batch["space"].to_pylist(), object)
            for name in dict.fromkeys(spaces):
                part = batch.filter(pa.array(spaces == name))
                unit = _unit(part["v"])
                pivot = places.get(name, unit[:0])
                own_cell = np.zeros(len(unit), np.int64)
                row, cell = np.arange(len(unit)), own_cell
                if len(pivot):
                    far = _distances(unit, pivot)
                    own_cell = far.argmin(1)
                    gap = np.maximum(_distances(pivot, pivot), 1e-12)[own_cell]
                    beyond = (far**2 - far[np.arange(len(unit)), own_cell][:, None] ** 2) / (2 * gap)
                    near = beyond <= reach
                    near[np.arange(len(unit)), own_cell] = True
                    row, cell = np.nonzero(near)
                copied = part.select(["space", "id", "copies", "v"]).take(pa.array(row))
                yield copied.append_column("cell", pa.array(cell)).append_column("own", pa.array(own_cell[row] == cell))

    cells = distinct.select("space", "id", "copies", "v").mapInArrow(to_cells, f"space string, id long, copies long, v {kind}, cell long, own boolean")
    found = cells.groupBy("space", "cell").applyInArrow(lambda t: _join_cell(t, min_cosine), "id long, n_links long, linked long")
    found = materialize(found, f"{folder}/found")
    groups = components(found.where("id != linked").select(F.col("id").alias("a"), F.col("linked").alias("b")))
    named = found.where("n_links is not null").select("id", "n_links").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = distinct.join(named.join(smallest, "component").select("id", "n_links", "component_id"), "id").select("hashes", "n_links", "component_id")
    named = materialize(named, f"{folder}/named")
    joined = vectors.select("vec_id", F.when(usable, hashes).alias("hashes")).join(named, "hashes", "left")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.93."""
    return embedding_components(read_table(spark, folder, "embeddings"), min_cosine=0.93)
