"""Mixing sources to target weights.

Each source is cut into blocks of documents by a hash, and a block is drawn once for every pass over it.  A
binary tree splits the draws among output shards: at each node every source's draws are divided by a
multivariate hypergeometric draw, so each shard gets a fair random share of every source, and the numbers add
up exactly.  Each shard then takes its next draws from the source's permuted blocks and shuffles locally.
The tree and the blocks are small at any corpus size; documents only look up what their block got.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncframe.llm.columns import document_key, let
from syncframe.sources.tables import materialize, new_run_dir, read_table

#: Weights of the sources in order of their names, over and over.
WEIGHTS = (5, 2, 1)


def _uniform(*key: Column) -> Column:
    """A number from 0 to 1 that depends on the key only."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """Add weight and target to (source, source_size): shares of the total by weight, none above `most` times
    its source; what the full ones leave goes to the others by weight."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    listed = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights)))
    # In the order in which sources fill up, each one's level is what the rest would get per unit of weight.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    listed = listed.withColumn("_level", level).withColumn("_rank", F.row_number().over(filling))
    fits = F.when(F.col("_level") * F.col("weight") <= most * F.col("source_size"), F.struct("_rank", "_level"))
    final = F.coalesce(F.min(fits).over(everything)["_level"], F.lit(0.0))
    return listed.withColumn("target", F.least(most * F.col("source_size"), final * F.col("weight"))).drop("_level", "_rank")


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """(source_no, shard, quota): the draws of every source dealt to 2**levels shards of equal size.

    `quotas` has source_no (from 0, without gaps) and quota.
    """
    root = quotas.agg(F.transform(F.array_sort(F.collect_list(F.struct("source_no", "quota"))), lambda x: x["quota"]).alias("counts"))
    nodes = root.select(F.lit(0).alias("node"), F.coalesce("counts", F.array().cast("array<long>")).alias("counts"))
    zero = F.lit(0).cast("long")
    for level in range(levels):
        size = F.aggregate("counts", zero, lambda total, n: total + n)
        # Going through all draws one by one, each falls to the left half with the share of places still free there.
        start = F.struct(size.alias("rest"), F.floor(size / 2 + _uniform(F.lit(seed), F.lit(level), F.col("node"))).alias("free"), F.array().cast("array<long>").alias("left"))

        def source(state: Column, n: Column) -> Column:
            draws = F.when(n > 0, F.sequence(F.lit(1).cast("long"), n)).otherwise(F.array().cast("array<long>"))
            taken = F.aggregate(
                draws, zero,
                lambda x, k: x + F.when(_uniform(F.lit(seed), F.lit(level), F.col("node"), state["rest"], k) * (state["rest"] - k + 1) < state["free"] - x, 1).otherwise(0),
            )
            return let(taken, lambda t: F.struct((state["rest"] - n).alias("rest"), (state["free"] - t).alias("free"), F.concat(state["left"], F.array(t)).alias("left")))

        left = nodes.select("node", "counts", F.aggregate("counts", start, source)["left"].alias("left"))
        right = F.transform(F.arrays_zip("counts", "left"), lambda x: x["counts"] - x["left"])
        halves = F.array(F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("counts")), F.struct((F.col("node") * 2 + 1).alias("node"), right.alias("counts")))
        nodes = left.select(F.explode(halves).alias("h")).select("h.*")
    return nodes.select(F.col("node").alias("shard"), F.posexplode("counts").alias("source_no", "quota"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = 3, blocks: int = 256, levels: int = 4, seed: int = 17) -> DataFrame:
    """Plan a mix of all documents (columns doc_id, source, text) in which every source has its target size.

    Sizes are counted in words.  Returns one row per document: doc_id, source, size, source_size, target,
    shards (where each of its copies goes, at most `most`), taken (its words in the mix) and key, by which
    `mixed_documents` finds the document, also one without a doc_id.  Documents are
    taken whole: a source's last, partly used block gives those that fill the target best, so the
    total stays within a small document of it.  A null text has no words; a null source is a source of its own;
    documents without words are taken no more than others.  The plan depends on the data and `seed` only.
    """
    folder = new_run_dir(docs.sparkSession, "mixing")
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    block = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(blocks))
    sized = materialize(docs.withColumn("key", document_key()).select("doc_id", "key", F.col("source").cast("string").alias("source"), size.alias("size"), block.alias("block")), f"{folder}/sized")
    in_blocks = materialize(sized.groupBy("source", "block").agg(F.sum("size").alias("words")), f"{folder}/blocks")
    sources = source_targets(in_blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    sources = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = materialize(sources.withColumn("passes", passes).withColumn("rest", F.round(F.col("target") - passes * F.col("source_size")).cast("long")), f"{folder}/sources")

    # After the full passes, blocks are used once more, each that still fits into the rest of the target.
    listed = in_blocks.join(F.broadcast(sources), in_blocks["source"].eqNullSafe(sources["source"])).groupBy("source_no", "passes", "rest")
    listed = listed.agg(F.array_sort(F.collect_list(F.struct("block", "words"))).alias("all"))
    start = F.struct(F.col("rest").alias("room"), F.array().cast("array<long>").alias("blocks"))
    more = F.aggregate("all", start, lambda s, x: F.when(
        (x["words"] > 0) & (x["words"] <= s["room"]), F.struct((s["room"] - x["words"]).alias("room"), F.concat(s["blocks"], F.array(x["block"])).alias("blocks"))
    ).otherwise(s))
    listed = listed.withColumn("more", more)
    left_over = F.get(F.filter("all", lambda x: (x["words"] > 0) & ~F.array_contains("more.blocks", x["block"])), F.lit(0))["block"]
    used = listed.select("source_no", "passes", F.col("more.room").alias("room"), "more.blocks", left_over.alias("partly"), F.explode("all").alias("b"))
    extra = F.when(F.array_contains("blocks", F.col("b.block")), "all").when((F.col("b.block") == F.col("partly")) & (F.col("room") > 0), "some").otherwise("none")
    used = used.select("source_no", "passes", "room", "b.*", extra.alias("extra"))
    used = materialize(used.withColumn("draws", F.col("passes") + (F.col("extra") != "none").cast("int")), f"{folder}/used")

    quotas = split_quotas(used.groupBy("source_no").agg(F.sum("draws").alias("quota")), levels, seed)
    by_shard = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    quotas = quotas.where("quota > 0").withColumn("first", F.coalesce(F.sum("quota").over(by_shard), F.lit(0)))
    dealt = quotas.select("source_no", "shard", F.explode(F.sequence(F.col("first") + 1, F.col("first") + F.col("quota"))).alias("turn"))
    drawn = used.where("draws > 0").select("source_no", "block", F.explode(F.sequence(F.lit(1).cast("long"), F.col("draws").cast("long"))).alias("pass"))
    permuted = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed), "source_no", "block", "pass"), "block", "pass")
    drawn = drawn.withColumn("turn", F.row_number().over(permuted).cast("long")).join(dealt, ["source_no", "turn"])
    shards = drawn.groupBy("source_no", "block").agg(F.transform(F.array_sort(F.collect_list(F.struct("pass", "shard"))), lambda x: x["shard"]).alias("shards"))
    lookup = used.join(shards, ["source_no", "block"], "left").join(sources.select("source_no", "source", "source_size", "target"), "source_no")
    lookup = materialize(lookup.withColumnRenamed("block", "at").withColumnRenamed("source", "of"), f"{folder}/lookup")

    placed = sized.join(lookup, sized["source"].eqNullSafe(lookup["of"]) & (F.col("block") == F.col("at")))
    # In a partly used block the largest documents that still fit are taken first.
    partly = placed.where("extra = 'some'").groupBy("source_no", "room").agg(F.sort_array(F.collect_list(F.struct("size", "key")), asc=False).alias("all"))
    nothing = F.struct(F.col("room").alias("room"), F.array().cast("array<long>").alias("ids"))
    fill = F.aggregate("all", nothing, lambda s, x: F.when(
        (x["size"] > 0) & (x["size"] <= s["room"]), F.struct((s["room"] - x["size"]).alias("room"), F.concat(s["ids"], F.array(x["key"])).alias("ids"))
    ).otherwise(s))
    filling = partly.select(F.explode(fill["ids"]).alias("filling")).distinct()
    placed = placed.join(filling, F.col("key") == F.col("filling"), "left")
    copies = F.col("passes") + ((F.col("extra") == "all") | F.col("filling").isNotNull()).cast("int")
    copies = F.least(copies, F.lit(most)).cast("int")
    own = F.slice(F.coalesce("shards", F.array().cast("array<int>")), F.lit(1), copies)
    return placed.select("doc_id", "source", "size", "source_size", "target", own.alias("shards"), (copies * F.col("size")).alias("taken"), "key")


def mixed_documents(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """The documents as often as the plan takes them, shard by shard, each shard in random order."""
    copies = plan.groupBy(F.col("key").alias("_key")).agg(F.max("shards").alias("_shards")).select("_key", F.posexplode("_shards").alias("_pass", "_shard"))
    order = F.xxhash64(F.lit(seed), "_key", "_pass")
    return docs.withColumn("_key", document_key()).join(copies, "_key").repartition("_shard", F.pmod(order, F.lit(64))).sortWithinPartitions("_shard", order).select(*docs.columns)


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 5, 2 and 1 in turn."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "shards")
