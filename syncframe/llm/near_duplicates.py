"""Near-duplicate documents: an exact Jaccard join on word shingles by several token orders.

If two sets are similar enough, their rarest tokens must overlap: under any order of all tokens that is the
same for every document, the first `n - ceil(t * n) + 1` tokens of both share at least one.  The join uses
this three times.  Tokens that only one document holds never match, so a document with more than
`1 - t` of them is out at once.  What is left is split into families by shared tokens at the front of one
order, rarest first.  Inside a family a pair is compared only if its fronts meet under each of two orders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm import packed, words
from syncframe.llm.graph import components
from syncframe.sources.tables import materialize, new_run_dir, read_table

_TOKENS = "bucket int, keys binary, docs binary, tokens binary, counts binary"
#: Tokens keep 48 bits: in two documents of 500 shingles, two different ones then meet once in a billion pairs.
_TOKEN_BITS = np.uint64(0xFFFFFFFFFFFF0000)
#: Tokens of one family that a single task compares; larger families are split among tasks.
FAMILY_TOKENS = 4_000_000


def _shingles(counts: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, token) of every distinct shingle of each text, ordered by token."""
    keys, text, _ = packed.whole_windows(hashes, counts, size)
    starts = np.cumsum(counts) - counts
    parts = [(keys, text)]
    for short in range(1, size):
        texts = np.flatnonzero(counts == short)
        parts.append((words.mix(words.windows(hashes, short)[starts[texts]] + np.uint64(short)) if len(texts) else np.zeros(0, np.uint64), texts))
    keys, text = (np.concatenate(x) for x in zip(*parts, strict=True))
    keys &= _TOKEN_BITS
    order = np.lexsort((text, keys))
    keys, text = keys[order], text[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    return text[fresh], keys[fresh]


def _by_document(doc: np.ndarray, tokens: np.ndarray, counts: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    keys = words.mix(doc.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    batch = packed.deal(keys[order], n_buckets, docs=doc[order], tokens=tokens[order], counts=counts[order])
    return batch.set_column(0, "bucket", pa.compute.subtract(-1, batch["bucket"]).cast(pa.int32()))


def shared_shingles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, n, set_id, tokens) per document: its number of distinct shingles and, if at least `percent` of
    them occur in other documents too, those, rarest first.  Equal sets have equal set_ids."""
    n_buckets, n_answers = packed.bucket_count(docs.sparkSession), packed.bucket_count(docs.sparkSession, 1)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids,), counts, hashes in packed.text_runs(batches, lower=True):
            text, tokens = _shingles(counts, hashes, size)
            sizes = np.bincount(text, minlength=len(ids)).astype(np.uint32)
            yield _by_document(ids, np.zeros(len(ids), np.uint64), sizes, n_answers)
            if len(tokens):
                batch = packed.deal(tokens, n_buckets, docs=ids[text])
                none = pa.nulls(batch.num_rows, pa.binary())
                yield batch.append_column("tokens", none).append_column("counts", none)

    def occurring_twice(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            return table
        tokens, doc = packed.gather(table, docs=np.int64)
        order = np.argsort(tokens, kind="stable")
        tokens, doc = tokens[order], doc[order]
        heads = packed.heads(tokens)
        sizes = np.diff(np.r_[heads, len(tokens)])
        shared = np.repeat(sizes > 1, sizes)
        if not shared.any():
            return table.slice(0, 0)
        counts = np.repeat(sizes, sizes)[shared].astype(np.uint32)
        return pa.Table.from_batches([_by_document(doc[shared], tokens[shared], counts, n_answers)], schema=table.schema)

    def sets(table: pa.Table) -> pa.Table:
        _, doc, tokens, counts = packed.gather(table, docs=np.int64, tokens=np.uint64, counts=np.uint32)
        order = np.lexsort((tokens, counts * (tokens > 0), doc))
        doc, tokens, counts = doc[order], tokens[order], counts[order]
        # Rows that share a doc_id are one document with the shingles of all of them.
        again = np.zeros(len(doc), bool)
        again[1:] = (doc[1:] == doc[:-1]) & (tokens[1:] == tokens[:-1]) & (tokens[1:] > 0)
        heads = packed.heads(doc)
        n = np.add.reduceat(np.where(tokens == 0, counts.astype(np.int64), -again.astype(np.int64)), heads)
        own = (tokens > 0) & ~again
        n_shared = np.add.reduceat(own.astype(np.int64), heads)
        total = np.add.reduceat(np.where(own, words.mix(tokens), np.uint64(0)), heads)
        ends = np.r_[heads[1:], len(doc)]
        kept = (n > 0) & (100 * n_shared >= percent * n)
        whole = np.where(n_shared == n, total, words.mix(total ^ words.mix(doc[heads].astype(np.uint64))))
        ids = [s if k else None for s, k in zip(whole.view(np.int64).tolist(), kept, strict=True)]
        blobs = [tokens[a:b][own[a:b]].tobytes() if k else None for a, b, k in zip(heads, ends, kept, strict=True)]
        return pa.table({"doc_id": doc[heads], "n": n, "set_id": pa.array(ids, pa.int64()), "tokens": pa.array(blobs, pa.binary())})

    dealt = docs.mapInArrow(local, _TOKENS).groupBy("bucket").applyInArrow(occurring_twice, _TOKENS)
    return dealt.groupBy("bucket").applyInArrow(sets, "doc_id long, n long, set_id long, tokens binary")


def _front(n: np.ndarray, n_shared: np.ndarray, percent: int) -> np.ndarray:
    """How many of the shared tokens belong to the front: tokens of one document alone come first."""
    return np.maximum(n - (percent * n + 99) // 100 + 1 - (n - n_shared), 0)


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """(id, component) of the sets that share a token at the front of the order from rare to frequent."""
    n_buckets = packed.bucket_count(sets.sparkSession)

    def fronts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [np.frombuffer(x, np.uint64) for x in batch["tokens"].to_pylist()]
            ids, n = batch["set_id"].to_numpy(), batch["n"].to_numpy()
            sizes = _front(n, np.array([len(x) for x in tokens]), percent)
            front = np.concatenate([x[:k] for x, k in zip(tokens, sizes, strict=True)]) if len(tokens) else np.zeros(0, np.uint64)
            if len(front):
                order = np.argsort(front, kind="stable")
                yield packed.deal(front[order], n_buckets, sets=np.repeat(ids, sizes)[order])

    def stars(table: pa.Table) -> pa.Table:
        tokens, ids = packed.gather(table, sets=np.int64)
        order = np.lexsort((ids, tokens))
        tokens, ids = tokens[order], ids[order]
        heads = packed.heads(tokens)
        links = np.stack([np.repeat(ids[heads], np.diff(np.r_[heads, len(ids)])), ids], 1)
        links = links[links[:, 0] != links[:, 1]]
        links = links[np.lexsort(links.T)]
        links = links[np.r_[True, (links[1:] != links[:-1]).any(1)]] if len(links) else links
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    fronts_of = sets.select("set_id", "n", "tokens").mapInArrow(fronts, "bucket int, keys binary, sets binary")
    return components(fronts_of.groupBy("bucket").applyInArrow(stars, "a long, b long"))


def _linked(table: pa.Table, percent: int) -> pa.Table:
    """Split one family into sets connected by links."""
    ids, n = table["set_id"].to_numpy(), table["n"].to_numpy()
    raw = [np.frombuffer(x, np.uint64) for x in table["tokens"].to_pylist()]
    sizes = np.array([len(x) for x in raw])
    names, token, counts = np.unique(np.concatenate(raw), return_inverse=True, return_counts=True)
    owner, cuts = np.repeat(np.arange(len(raw)), sizes), np.r_[0, np.cumsum(sizes)]
    front = _front(n, sizes, percent)
    orders = []
    for salt in (1, 2):
        rank = np.empty(len(names), np.int64)
        rank[np.lexsort((words.mix(names + np.uint64(salt)), counts))] = np.arange(len(names))
        ranked = rank[token]
        by = np.lexsort((ranked, owner))
        first = by[np.arange(len(by)) - np.repeat(cuts[:-1], sizes) < np.repeat(front, sizes)]
        lists = first[np.argsort(token[first], kind="stable")]
        starts = np.searchsorted(token[lists], np.arange(len(names) + 1))
        orders.append((np.split(token[first], np.cumsum(front.clip(max=sizes))[:-1]), owner[lists], starts))
    group = np.arange(len(raw))
    marked = np.zeros(len(names), bool)
    for i in range(1, len(raw)):
        near = None
        for fronts, members, starts in orders:
            met = np.unique(np.concatenate([members[starts[t] : starts[t + 1]] for t in fronts[i]] or [members[:0]]))
            near = met if near is None else near[np.isin(near, met, assume_unique=True)]
        near = near[(near < i) & (group[near] != group[i])]
        near = near[(100 * n[near] >= percent * n[i]) & (100 * n[i] >= percent * n[near])]
        if not len(near):
            continue
        mine = token[cuts[i] : cuts[i + 1]]
        marked[mine] = True
        both = np.array([np.count_nonzero(marked[token[cuts[j] : cuts[j + 1]]]) for j in near])
        marked[mine] = False
        for j in near[100 * both >= percent * (n[i] + n[near] - both)]:
            group[group == group[j]] = group[i]
    return pa.table({"set_id": ids, "linked": ids[group]})


def _solved(sets: DataFrame, percent: int, family_tokens: int, folder: str) -> DataFrame:
    """(set_id, linked): sets connected by links within their family (column component) have the same `linked`.

    A family with more than `family_tokens` tokens is cut into blocks by a hash of its sets.  Every two blocks
    are compared in a task of their own, and what those tasks found is joined up afterwards.
    """
    totals = sets.groupBy("component").agg((F.sum(F.length("tokens")) / 8).alias("total")).where(F.col("total") > family_tokens)
    large = materialize(totals.select("component", F.ceil(2 * F.col("total") / family_tokens).alias("blocks")), f"{folder}/large")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: other != own)
    pairs = F.transform(others, lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")))
    dealt = sets.join(large, "component", "left").select("component", "set_id", "n", "tokens", F.explode(F.coalesce(pairs, whole)).alias("pair"))
    dealt = dealt.select("component", "set_id", "n", "tokens", "pair.a", "pair.b")
    linked = dealt.groupBy("component", "a", "b").applyInArrow(lambda t: _linked(t, percent), "set_id long, linked long")
    if large.isEmpty():
        return linked
    return components(linked.select(F.col("set_id").alias("a"), F.col("linked").alias("b"))).select(F.col("id").alias("set_id"), F.col("component").alias("linked"))


def jaccard_components(docs: DataFrame, size: int = 5, percent: int = 75, family_tokens: int = FAMILY_TOKENS) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least `percent` / 100.

    Words are runs of characters other than space and the controls 0x09 to 0x0D, with A-Z in lower case.  A
    document's set holds its distinct runs of `size` words; a shorter text is one run as a whole.  Null texts
    and texts without words have an empty set and are linked with nothing.  Returns one row per doc_id:
    n_shingles and component_id, the smallest doc_id that links reach, itself included.  Rows that share a
    doc_id are one document with the shingles of all of them.  Rows without a doc_id are left out.
    `family_tokens` bounds what one task compares at a time; it does not change the result.
    """
    folder = new_run_dir(docs.sparkSession, "near_duplicates")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = materialize(shared_shingles(texts, size, percent), f"{folder}/sets")
    # Copies have equal sets; one of them stands for all.
    sets = found.where("set_id is not null").groupBy("set_id").agg(F.first("n").alias("n"), F.first("tokens").alias("tokens"))
    sets = materialize(sets, f"{folder}/distinct")
    families = _families(sets, percent).withColumnRenamed("id", "set_id")
    linked = _solved(sets.join(families, "set_id"), percent, family_tokens, folder)
    members = found.where("set_id is not null").select("doc_id", "set_id").join(linked, "set_id", "left")
    members = materialize(members.select("doc_id", F.coalesce("linked", "set_id").alias("linked")), f"{folder}/members")
    smallest = members.groupBy("linked").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("members")).where("members > 1")
    named = members.join(smallest, "linked").select("doc_id", "component_id")
    return found.select("doc_id", F.col("n").alias("n_shingles")).join(named, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents on five-word shingles at a similarity of 0.75."""
    return jaccard_components(read_table(spark, folder, "documents"), size=5, percent=75)
