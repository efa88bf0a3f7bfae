"""From raw documents to packed training sequences, stage by stage.

    import corpus_pipeline
    packed = corpus_pipeline.run(spark, "/landing")

Every stage takes the documents its predecessor kept and writes what it keeps as Parquet, so a lost executor
or a restart never reaches further back than one stage.  A folder holds `documents` and `labels`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm import mixing, near_duplicates, packing, secrets, toxicity
from syncframe.operators.keys import join_unique
from syncframe.sources.tables import materialize, new_run_dir, read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below 0.5."""
    index = toxicity.build_index(docs, toxicity.training_labels(read_table(spark, folder, "labels")))
    return toxicity.with_toxicity(docs, index).where("toxicity.score < 0.5").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id.

    Rows are told apart by a number of their own, so copies also go if they share a doc_id or have none.  Documents
    without words are nobody's copies and stay.
    """
    numbered = docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"))
    rows = materialize(numbered, f"{new_run_dir(spark, 'numbered_documents')}/rows")
    groups = near_duplicates.jaccard_components(rows.select(F.col("row").alias("doc_id"), "document.text"), size=5, percent=75)
    rank = F.struct(F.col("document.doc_id").isNull().alias("nameless"), "document.doc_id", "row")
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", rank.alias("rank")), "row")
    kept = members.groupBy("component_id").agg(F.min("rank")["row"].alias("kept"), F.count("*").alias("members")).where("members > 1")
    copies = join_unique(members, kept, ["component_id"], "inner").where("row != kept").select("row")
    return rows.join(copies, "row", "left_anti").select("document.*")


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with keys, tokens and passwords masked in their texts."""
    masked = secrets.mask_secrets(docs, secrets.scan_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.mixed_documents(docs, mixing.mix_sources(docs))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where every piece of every document goes in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("ngram_jaccard_join", without_near_duplicates),
    ("secret_scans", without_secrets),
    ("source_mixing", mixed),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    out = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, folder, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = materialize(stage(spark, docs, folder), f"{out}/{number}-{name}")
    return docs
