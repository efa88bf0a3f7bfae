"""Source mixing and packing keep every total, and the whole pipeline runs."""

import os
from collections import defaultdict

import numpy as np
import pytest
from brute import WORD, made_up_texts
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from syncframe.llm import mixing, packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_source_targets(spark):
    sizes = {"a": 100, "b": 100, "c": 700, None: 100}
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    # a and the null source, of weight 5, stop at three times their size; b and c share the rest 2 to 1
    assert got == pytest.approx({"a": 300, "b": 800 / 3, "c": 400 / 3, None: 300})


def test_mix_meets_its_targets(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 4}") for i, t in made_up_texts(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    taken, target = defaultdict(int), {}
    for r in got:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken == r.size * len(r.shards) <= 3 * r.size and r.size == len(WORD.findall(rows[r.doc_id - 1][1] or ""))
    assert len(got) == len(rows) and all(abs(taken[s] - target[s]) <= 20 for s in target)
    assert sorted(got) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    assert mixing.mix_sources(docs.where("false")).count() == 0


def test_mix_keeps_documents_without_id(spark):
    rows = [(None if i % 3 else i, f"{t or ''} w{i}", f"s{i % 2}") for i, t in made_up_texts(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_sources(docs)
    taken = {r.source: r.taken for r in plan.groupBy("source").agg(F.sum("taken").alias("taken")).collect()}
    got = defaultdict(int)
    for r in mixing.mixed_documents(docs, plan).collect():
        got[r.source] += len(WORD.findall(r.text))
    assert got == taken and all(abs(taken[r.source] - r.target) <= 20 for r in plan.collect())


def test_quotas_add_up(spark):
    quotas = spark.createDataFrame([(0, 50), (1, 0), (2, 13)], "source_no int, quota long")
    got = mixing.split_quotas(quotas, levels=3, seed=1).collect()
    by_shard, by_source = defaultdict(int), defaultdict(int)
    for r in got:
        by_shard[r.shard] += r.quota
        by_source[r.source_no] += r.quota
    assert by_source == {0: 50, 1: 0, 2: 13} and set(by_shard.values()) <= {7, 8} and min(r.quota for r in got) >= 0


def test_pieces_round_trip_and_fill_sequences(spark):
    rows = [*made_up_texts(60), (500, "a  b\n\nc \n d\t'tis  "), (501, "x <|endoftext|> y"), (502, " lead"), (503, "tail \n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = packing.token_pieces(docs, TOKENIZER, capacity=64, with_ids=True).cache()
    packed = packing.pack_pieces(pieces, capacity=64).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids, places = defaultdict(list), defaultdict(list)
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and r.length == len(r.ids) and (r.piece == 0 or r.length == 64)
        ids[r.doc_id] += r.ids
        places[r.sequence_id].append((r.offset, r.length))
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows}
    for own in places.values():
        own.sort()
        assert [a for a, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(own[-1]) <= 64
    assert len(places) <= 1.03 * sum(map(len, ids.values())) / 64 + 1
    assert packing.pack_documents(docs.where("false"), TOKENIZER).count() == 0


def test_encoding_keeps_no_words_in_memory():
    known = packing._Pieces(TOKENIZER)
    ids = np.frombuffer(known.of_text("one two\nthree rare words"), "<u4").tolist()
    assert ids == Tokenizer.from_file(TOKENIZER).encode("one two\nthree rare words", add_special_tokens=False).ids and not known


def test_pipeline(spark, data_root):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{data_root}/sf0.001")
        assert kept.columns == docs.columns and 0 < kept.count()
        docs = kept.checkpoint()


def test_copies_leave_the_pipeline_whatever_their_ids(spark, data_root):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(7, text), (7, text), (5, text + " more"), (None, text), (None, text), (8, "something else"), (8, "another text"), (9, None), (9, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string").repartition(4)
    kept = corpus_pipeline.without_near_duplicates(spark, docs, data_root)
    assert kept.columns == docs.columns
    key = lambda r: (str(r[0]), str(r[1]))
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=key) == sorted(rows[2:3] + rows[5:], key=key)
    assert corpus_pipeline.without_near_duplicates(spark, docs.where("false"), data_root).count() == 0
