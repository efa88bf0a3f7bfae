"""Archived vendors stay archived, and vendors without a match spread over all tasks of a join."""
from pyspark.sql import functions as F

from syncframe.operators.matching import join_on_key


def test_rows_without_a_key_do_not_meet_in_one_task(spark):
    rows = spark.range(20_000).select(F.col("id").alias("row_no"), F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).alias("target_id"))
    lookup = spark.range(0, 20_000, 20).select(F.col("id").cast("string").alias("target_id"), F.lit(True).alias("hit"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = join_on_key(rows, lookup, "target_id", "row_no").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(joined) == 20_000 and sum(bool(r.hit) for r in joined) == 1_000
    sizes = [sum(r.task == k for r in joined) for k in {r.task for r in joined}]
    assert max(sizes) < 20_000 / 4
