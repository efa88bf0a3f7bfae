"""How far the sources of each language differ in their words.

A language's vocabulary, the terms of at least `min_docs` of its documents, is dealt into shards.  Each shard's
sorted terms make a minimal acyclic transducer.  The texts are read again, their terms stream through the transducers
and are counted by ordinal, and ordinals stand for the terms from then on, also where equal values are ranked.

Shares are whole billionths: a term's share of a group is 1 + floor(10^9 * (count + 1) / (N + V)), with the group's
count of all V terms as N.  A term's divergence from q is floor((p - q)^2 / q).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncframe.llm import packed, words
from syncframe.llm.transducer import Transducer
from syncframe.operators.keys import running_totals
from syncframe.sources.tables import materialize, new_run_dir, read_table

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_DEALT = "lang string, shard int, sources array<string>, terms array<string>, counts array<long>"
_COMPARED = "lang string, source string, number int, gaps array<long>, ordinals array<long>, values array<long>"
_COUNTED = "lang string, shard int, source string, ordinals array<long>, counts array<long>"


def _strings(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts raw[start:end] in lower case."""
    sizes = ends - starts
    borders = np.r_[0, np.cumsum(sizes)]
    at = np.repeat(starts - borders[:-1], sizes) + np.arange(borders[-1])
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(_LOWER[raw[at]]))


def _lists(values: pa.Array, cuts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values)


def _dealt_terms(texts: DataFrame, per_document: bool, n_shards: int) -> DataFrame:
    """The terms of all texts, counted for each source once per document or every time.

    `texts` has lang, source and text, without nulls.  A row holds the terms that one run of a task has for a shard
    of a language.  Runs are of bounded size and added up first, so however frequent a term is, its shard gets it once
    from each run and source.
    """

    def row_batch(groups: list[tuple], held: list[tuple]) -> pa.RecordBatch:
        langs = {lang: k for k, lang in enumerate(dict.fromkeys(lang for lang, _ in groups))}
        lang_of = np.array([langs[lang] for lang, _ in groups])
        hashes, group, counts = (np.concatenate(x) for x in list(zip(*held, strict=True))[:3])
        terms = pa.concat_arrays([x[3] for x in held])
        _, first, same = np.unique(words.mix(hashes + group.astype(np.uint64)), return_index=True, return_inverse=True)
        total = np.zeros(len(first), np.int64)
        np.add.at(total, same, counts)
        shard, group = packed.bucket_of(hashes[first], n_shards), group[first]
        order = np.lexsort((shard, lang_of[group]))
        heads = packed.heads(lang_of[group[order]] * n_shards + shard[order])
        cuts = np.r_[heads, len(order)]
        return pa.RecordBatch.from_pydict({
            "lang": pa.array([groups[g][0] for g in group[order][heads]], pa.string()),
            "shard": pa.array(shard[order][heads], pa.int32()),
            "sources": _lists(pa.array([source for _, source in groups], pa.string()).take(pa.array(group[order])), cuts),
            "terms": _lists(terms.take(pa.array(first[order])).cast(pa.string()), cuts),
            "counts": _lists(pa.array(total[order]), cuts),
        })

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[tuple, int] = {}
        held, n_held = [], 0
        for batch in batches:
            group = np.array([numbers.setdefault(g, len(numbers)) for g in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True)], np.int64)
            raw, borders = words.text_buffers(batch["text"])
            for a, b in words.chunks(borders):
                hashes, starts, ends, counts = words.hashed_words(raw, borders[a : b + 1], True, words.LETTERS)
                text = np.repeat(np.arange(a, b), counts)
                if per_document:
                    once = np.unique(words.mix(hashes + text.astype(np.uint64)), return_index=True)[1]
                    hashes, starts, ends, text = hashes[once], starts[once], ends[once], text[once]
                _, first, n = np.unique(words.mix(hashes + group[text].astype(np.uint64)), return_index=True, return_counts=True)
                held.append((hashes[first], group[text[first]], n, _strings(raw[int(borders[a]) :], starts[first], ends[first])))
                n_held += len(first)
                if n_held >= packed.RUN_WORDS:
                    yield row_batch(list(numbers), held)
                    held, n_held = [], 0
        if n_held:
            yield row_batch(list(numbers), held)

    return texts.select("lang", "source", "text").mapInArrow(deal, _DEALT)


def _flat(table: pa.Table, column: str) -> pa.Array:
    """The values of all lists of a column."""
    return table[column].combine_chunks().flatten()


def shared_vocabulary(texts: DataFrame, min_docs: int) -> DataFrame:
    """The terms that at least `min_docs` documents of a language use: lang, shard, term and its ordinal in byte order."""

    def kept(key: tuple, table: pa.Table) -> pa.Table:
        terms = pa.table({"term": _flat(table, "terms"), "n": _flat(table, "counts")}).group_by("term", use_threads=False).aggregate([("n", "sum")])
        terms = terms.filter(pa.compute.greater_equal(terms["n_sum"], min_docs))["term"]
        return pa.table({"lang": pa.array([key[0].as_py()] * len(terms), pa.string()), "shard": pa.array([key[1].as_py()] * len(terms), pa.int32()), "term": terms})

    dealt = _dealt_terms(texts.withColumn("source", F.lit("")), True, packed.bucket_count(texts.sparkSession, 1))
    terms = dealt.groupBy("lang", "shard").applyInArrow(kept, "lang string, shard int, term string")
    return running_totals(terms, ["lang"], ["term"]).select("lang", "shard", "term", (F.col("position") - 1).alias("ordinal"))


def _recount(key: tuple, vocabulary: pa.Table, found: pa.Table) -> pa.Table:
    """How often each source uses each term of a shard, by streaming the terms through the shard's transducer."""
    vocabulary = vocabulary.sort_by("ordinal")
    machine = Transducer.build(x.encode() for x in vocabulary["term"].to_pylist())
    data, borders = words.text_buffers(_flat(found, "terms"))
    local = machine.ordinals(data, borders[:-1], borders[1:])
    sources = _flat(found, "sources").dictionary_encode()
    source = sources.indices.to_numpy().astype(np.int64)
    known = local >= 0
    pair, same = np.unique(source[known] * max(len(vocabulary), 1) + local[known], return_inverse=True)
    counts = np.zeros(len(pair), np.int64)
    np.add.at(counts, same, _flat(found, "counts").to_numpy()[known])
    source, local = np.divmod(pair, max(len(vocabulary), 1))
    heads = packed.heads(source)
    cuts = np.r_[heads, len(pair)]
    return pa.table({
        "lang": pa.array([key[0].as_py()] * len(heads), pa.string()),
        "shard": pa.array([key[1].as_py()] * len(heads), pa.int32()),
        "source": sources.dictionary.take(pa.array(source[heads])).cast(pa.string()),
        "ordinals": _lists(pa.array(vocabulary["ordinal"].to_numpy()[local]), cuts),
        "counts": _lists(pa.array(counts), cuts),
    })


def _shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (count + 1) / total), by long division, three digits at a time."""
    rest, share = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // total
        rest %= total
    return 1 + share


def _compare(top: int):
    def compare(key: tuple, table: pa.Table) -> pa.Table:
        """One row per source: a shard's part of its divergence from every source, by their numbers, and its `top` terms."""
        table = table.sort_by("number")
        sizes = pa.compute.fill_null(pa.compute.list_value_length(table["ordinals"]), 0).to_numpy()
        ordinals, term = np.unique(_flat(table, "ordinals").to_numpy(), return_inverse=True)
        counts = np.zeros((len(table), len(ordinals)), np.int64)
        counts[np.repeat(np.arange(len(table)), sizes), term] = _flat(table, "counts").to_numpy()
        totals, n_terms = table["total"].to_numpy(), table["n_terms"][0].as_py()
        shares = _shares(counts, (totals + n_terms)[:, None])
        whole = _shares(counts.sum(0), totals.sum() + n_terms)
        gaps, best_terms, best_values = [], [], []
        for own, count in zip(shares, counts, strict=True):
            gaps.append(((own - shares) ** 2 // shares).sum(1))
            leads = np.flatnonzero((count > 0) & (own > whole))
            values = (own[leads] - whole[leads]) ** 2 // whole[leads]
            best = np.lexsort((leads, -values))[:top]
            best_terms.append(ordinals[leads[best]])
            best_values.append(values[best])
        lists = {name: pa.array(x, pa.list_(pa.int64())) for name, x in (("gaps", gaps), ("ordinals", best_terms), ("values", best_values))}
        return pa.table({"lang": table["lang"], "source": table["source"], "number": table["number"], **lists})

    return compare


def _rank(top: int):
    def rank(key: tuple, table: pa.Table) -> pa.Table:
        """A source's divergence from each other source and its `top` terms, from the parts of all shards."""
        own = table["number"][0].as_py()
        gaps = _flat(table, "gaps").to_numpy().reshape(len(table), -1).sum(0)
        others = np.delete(np.arange(len(gaps)), own)
        others = others[np.lexsort((others, -gaps[others]))]
        ordinals, values = _flat(table, "ordinals").to_numpy(), _flat(table, "values").to_numpy()
        best = np.lexsort((ordinals, -values))[:top]
        n = len(others) + len(best)
        return pa.table({
            "lang": pa.array([key[0].as_py()] * n, pa.string()),
            "source": pa.array([key[1].as_py()] * n, pa.string()),
            "part": pa.array(["pair"] * len(others) + ["term"] * len(best), pa.string()),
            "ordinal": np.r_[others, ordinals[best]].astype(np.int64),
            "value": np.r_[gaps[others], values[best]].astype(np.int64),
            "rank": np.r_[1 : len(others) + 1, 1 : len(best) + 1].astype(np.int32),
        })

    return rank


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """Compare the sources of each language with each other, and with the language as a whole.

    `docs` has lang, source and text; null is the same as empty, and other columns are ignored.  Terms are runs of
    letters A-Z, in lower case, and of characters beyond ASCII.  Returns lang, source, part, item, value and rank:

    - part `pair`: the divergence from each other source of the language, added up over the vocabulary (0 if it is empty);
    - part `term`: the `top` terms that the source uses more than the language does, by their divergence.

    Ranks follow the value, highest first, then the item in byte order.  Repeated rows count as often as they come.
    """
    spark = docs.sparkSession
    out = new_run_dir(spark, "divergence")
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    vocabulary = materialize(shared_vocabulary(texts, min_docs), f"{out}/vocabulary")
    dealt = _dealt_terms(texts, False, packed.bucket_count(spark, 1))
    counted = vocabulary.groupBy("lang", "shard").cogroup(dealt.groupBy("lang", "shard")).applyInArrow(_recount, _COUNTED)
    counted = materialize(counted, f"{out}/counts")

    totals = counted.select("lang", "source", F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x).alias("n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("n_terms"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = materialize(groups.fillna(0, ["total", "n_terms"]).withColumn("number", number), f"{out}/groups")

    shards = vocabulary.select("lang", "shard").distinct()
    every = groups.join(shards, "lang").join(counted, ["lang", "shard", "source"], "left")
    parts = every.groupBy("lang", "shard").applyInArrow(_compare(top), _COMPARED)
    parts = parts.groupBy("lang", "source").applyInArrow(_rank(top), "lang string, source string, part string, ordinal long, value long, rank int")
    parts = materialize(parts, f"{out}/parts")

    names = groups.select("lang", F.col("number").cast("long").alias("ordinal"), F.col("source").alias("item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = parts.where("part = 'pair'").join(names, ["lang", "ordinal"]).select(columns)
    terms = parts.where("part = 'term'").join(vocabulary.withColumnRenamed("term", "item"), ["lang", "ordinal"]).select(columns)
    # Without a vocabulary all divergences are 0, and the others follow by name.
    silent = groups.where("n_terms = 0").select("lang", "source", "number").join(names, "lang").where("number != ordinal")
    rank = (F.col("ordinal") + F.when(F.col("ordinal") < F.col("number"), 1).otherwise(0)).cast("int")
    silent = silent.withColumns({"part": F.lit("pair"), "value": F.lit(0).cast("long"), "rank": rank}).select(columns)
    return pairs.unionByName(silent).unionByName(terms)


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the documents' sources."""
    return source_divergence(read_table(spark, folder, "documents"))
