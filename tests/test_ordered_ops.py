"""Top-n, running totals and the metric order statistics against brute-force Python, with a hot group."""

import math
import random
from pathlib import Path

from pyspark.sql import functions as F

from syncframe.operators import metrics
from syncframe.operators.keys import first_n_per_group, running_totals


def _rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        # one group holds about a third of all rows
        g = "hot" if i % 3 == 0 else f"g{rnd.randint(0, 40)}"
        rows.append((g, rnd.randint(0, 50), i, rnd.choice([0, 1])))
    return rows


def test_first_n_per_group_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, t long, row_no long, flag long").repartition(7)
    got = {(r.g, r.rank): r.row_no for r in first_n_per_group(df, ["g"], ["t", "row_no"], 5, salt_buckets=8).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))[:5]
        for k, r in enumerate(ordered, 1):
            want[(g, k)] = r[2]
    assert got == want


def test_running_totals_match_brute_force(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "g string, t long, row_no long, flag long")
    got = {r.row_no: (r.position, r.flags) for r in running_totals(df, ["g"], ["t", "row_no"], {"flags": "flag"}, blocks=5).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        acc = 0
        for pos, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])), 1):
            acc += r[3]
            want[r[2]] = (pos, acc)
    assert got == want


def _points(spark, values, name="latency", kind="timing", tags=None):
    rows = [(i, name, kind, float(v), False, i, tags or {}) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "row_no long, name string, kind string, value double, failed boolean, ts long, tags map<string,string>").withColumn(
        "ts", F.timestamp_seconds("ts")
    )


def test_percentiles_by_index_formula(spark):
    p = metrics.percentiles(_points(spark, range(1, 101))).collect()[0]
    assert (p.p50, p.p90, p.p95, p.p99) == (51.0, 91.0, 96.0, 100.0)
    p = metrics.percentiles(_points(spark, [4, 1, 3, 2])).collect()[0]
    assert p.p50 == 3.0


def test_percentiles_skip_nan(spark):
    p = metrics.percentiles(_points(spark, [1, float("nan"), 2, 3])).collect()[0]
    assert (p.p50, p.p99) == (2.0, 3.0)


def test_values_at_every_position_match_a_sort(spark):
    rng = random.Random(5)
    series = {
        "ties": [1.0] * 700 + [2.0] * 650 + [rng.random() for _ in range(150)],
        "spread": [rng.lognormvariate(0, 3) for _ in range(1200)],
        "ends": [float("inf"), float("-inf"), -0.0, 0.0, 5e-324],
        "one": [7.0],
    }
    values = spark.createDataFrame([(k, v) for k, vs in series.items() for v in vs], "series string, value double").repartition(5)
    places = [(k, p) for k, vs in series.items() for p in {1, 2, len(vs) // 2, len(vs) // 2 + 1, len(vs)} if 1 <= p <= len(vs)]
    wanted = spark.createDataFrame(places, "series string, position long")
    for near, accuracy in [([0.5], 100), ([0.0, 1.0], 100), ([0.5, 0.99], 10_000), ([0.25], 10)]:
        got = {(r.series, r.position): r.value for r in metrics.values_at(values, wanted, near, accuracy).collect()}
        assert got == {(k, p): sorted(series[k])[p - 1] for k, p in places}


def test_few_values_are_put_in_order(spark, tmp_path):
    values = spark.range(200_000).select(F.lit("hot").alias("series"), (F.hash("id") / 7.0).alias("value"))
    wanted = spark.createDataFrame([("hot", 100_000)], "series string, position long")
    folder = lambda: set(Path(spark.conf.get("spark.checkpoint.dir")).glob("syncframe/running_totals/*/blocks"))
    before = folder()
    assert metrics.values_at(values, wanted, [0.5]).count() == 1
    (ordered,) = folder() - before
    assert spark.read.parquet(str(ordered)).count() < 200


def test_buckets_are_not_cumulative(spark):
    got = {r.bucket: r["count"] for r in metrics.buckets(_points(spark, [0.05, 0.3, 0.8, 1.5, 5]), [0.1, 0.5, 1, 2]).collect()}
    assert got == {"le_0.1": 1, "le_0.5": 1, "le_1": 1, "le_2": 1, "le_inf": 5}


def test_stats_median_and_stddev(spark):
    values = [3.0, 1.0, 4.0, 1.5]
    s = metrics.stats(_points(spark, values)).collect()[0]
    mean = sum(values) / 4
    sd = math.sqrt(sum((v - mean) ** 2 for v in values) / 3)
    assert s["count"] == 4 and s["sum"] == 9.5
    assert s.median == 2.25 and s["min"] == 1.0 and s["max"] == 4.0
    assert s.mean == round(mean, 6) and s.stddev == round(sd, 6)
    one = metrics.stats(_points(spark, [2.0])).collect()[0]
    assert one.stddev == 0.0 and one.median == 2.0


def test_series_names_sort_tags(spark):
    rows = [(1, "calls", "counter", 2.0, False, 1, {"b": "2", "a": "1"}), (2, "calls", "counter", -1.0, False, 2, {"a": "1", "b": "2"}),
            (3, "calls", "counter", 5.0, False, 3, {}), (4, "sync", "timing", 0.2, True, 4, {"t": "x"})]
    df = spark.createDataFrame(rows, "row_no long, name string, kind string, value double, failed boolean, ts long, tags map<string,string>")
    got = {r.series: r.value for r in metrics.counters(df).collect()}
    assert got == {"calls{a=1,b=2}": 1.0, "calls": 5.0, "sync_errors{t=x}": 1.0}


def test_gauges_last_set_plus_later_changes(spark):
    rows = [
        (1, "g", "gauge_inc", 5.0, None, 1),
        (2, "g", "gauge_set", 10.0, None, 2),
        (3, "g", "gauge_inc", 2.0, None, 3),
        (4, "g", "gauge_dec", 1.0, None, 3),
        (5, "h", "gauge_inc", 4.0, None, 1),
        (6, "h", "gauge_dec", 1.5, None, 2),
    ]
    df = spark.createDataFrame(rows, "row_no long, name string, kind string, value double, failed boolean, ts long").select(
        "*", F.timestamp_seconds("ts").alias("t"), F.create_map().cast("map<string,string>").alias("tags")
    ).drop("ts").withColumnRenamed("t", "ts")
    got = {r.series: r.value for r in metrics.gauges(df).collect()}
    assert got == {"g": 11.0, "h": 2.5}


def test_join_with_hot_and_null_keys_equals_plain_join(spark):
    from syncframe.operators.keys import join_unique

    rnd = random.Random(5)
    # a third of the left rows carry one hot key; some keys have no partner and some are null
    left = spark.createDataFrame(
        [("hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{rnd.randint(0, 60)}"), i) for i in range(3000)], "k string, v long"
    )
    right = spark.createDataFrame([("hot", "H")] + [(f"k{j}", f"R{j}") for j in range(0, 60, 2)], "k string, r string")
    for how in ("left", "inner", "left_semi", "left_anti"):
        plain = sorted((tuple(r) for r in left.join(right, ["k"], how).collect()), key=repr)
        got = sorted((tuple(r) for r in join_unique(left, right, ["k"], how).collect()), key=repr)
        assert got == plain, how


def test_running_totals_do_not_need_shuffle_reuse(spark):
    df = spark.range(50_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("t"), F.col("id").alias("row_no"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = running_totals(df, ["g"], ["t", "row_no"], blocks=16).groupBy("g").agg(F.count_distinct("position"), F.max("position"), F.count("*")).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert len(got) == 3 and all(r[1] == r[2] == r[3] for r in got)
