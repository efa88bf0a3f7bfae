"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over all terms of the examples.  A term found in more toxic than other examples
weighs more, in proportion to how unlikely that is by chance, so a single insult counts in a long text.  The
cosine of a text with every example is computed in full: frequent terms as a product of matrices, the others
through an inverted index.  The labels of the nearest examples, weighted by closeness, are the score; the
examples themselves are the evidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncframe.llm import packed, words
from syncframe.sources.tables import materialize, new_run_dir, read_table

#: Terms found in most examples, whose weights are kept as a full matrix.
FREQUENT = 1024
#: Texts compared with all examples at a time.
TEXTS = 128
#: Words whose terms are counted at a time.
WORDS = 300_000
#: Entries of the index that are weighed at a time.
POSTINGS = 1 << 19


class ExampleIndex:
    """Labelled examples in an inverted index of their terms.

    `terms` are sorted hashes and `idf` their weights.  The examples of term k, and how often each has it, are
    example[starts[k]:starts[k + 1]] and times[...].  Examples without any term are kept as a share of toxic ones,
    which is the score of texts without any.
    """

    def __init__(self, terms: np.ndarray, idf: np.ndarray, starts: np.ndarray, example: np.ndarray, times: np.ndarray, ids: np.ndarray, toxic: np.ndarray, neighbours: int):
        self.terms, self.idf, self.starts, self.example, self.neighbours = terms, idf, starts, example, neighbours
        self.ids, self.toxic = ids, toxic
        self.prior = (toxic.sum() + 1) / (len(toxic) + 2)
        # Weights are worked out for some terms at a time, as every task holds an index.
        cuts = np.unique(np.r_[np.searchsorted(starts, np.arange(0, len(example), POSTINGS)), len(terms)])
        blocks = [(a, b, slice(starts[a], starts[b])) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        weighed = lambda a, b, own: (1 + np.log(times[own])) * np.repeat(idf[a:b], np.diff(starts[a : b + 1]))
        norm = np.zeros(len(ids))
        for a, b, own in blocks:
            norm += np.bincount(example[own], weighed(a, b, own) ** 2, len(ids))
        norm = np.sqrt(norm)
        self.weight = np.zeros(len(example), np.float32)
        for a, b, own in blocks:
            self.weight[own] = weighed(a, b, own) / np.maximum(norm, 1e-300)[example[own]]
        plain = norm == 0
        self.without = (toxic[plain].sum() + self.prior) / (plain.sum() + 1)
        self.frequent = np.argsort(-np.diff(starts), kind="stable")[:FREQUENT]
        self.matrix = None

    def cosines(self, text: np.ndarray, term: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
        """The cosine of every text with every example; (text, term), sorted by text, has
        `weight` in the text's unit vector."""
        if self.matrix is None:
            self.column = np.full(len(self.terms), -1)
            self.column[self.frequent] = np.arange(len(self.frequent))
            self.matrix = np.zeros((len(self.frequent), len(self.ids)), np.float32)
            for k, t in enumerate(self.frequent):
                own = slice(self.starts[t], self.starts[t + 1])
                self.matrix[k, self.example[own]] = self.weight[own]
        column = self.column[term]
        often = column >= 0
        full = np.zeros((n_texts, len(self.frequent)), np.float32)
        full[text[often], column[often]] = weight[often]
        dots = full @ self.matrix
        text, term, weight = text[~often], term[~often], weight[~often]
        first, cuts = self.starts[term], np.searchsorted(text, np.arange(n_texts + 1))
        sizes = self.starts[term + 1] - first
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):  # one text's sums fit the processor's cache
            n = sizes[a:b]
            at = np.repeat(first[a:b] - (np.cumsum(n) - n), n)
            at += np.arange(len(at))
            dots[k] += np.bincount(self.example[at], np.repeat(weight[a:b], n) * self.weight[at], len(self.ids))
        return dots

    def _best(self, dots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        least = np.partition(dots, -self.neighbours)[-self.neighbours] if len(dots) > self.neighbours else 0.0
        found = np.flatnonzero((dots >= least - 1e-6) & (dots > 0))
        cosines = np.minimum(np.round(dots[found].astype(float), 6), 1.0)
        best = np.lexsort((found, -cosines))[: self.neighbours]
        return found[best], cosines[best]

    def nearest(self, term: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples of one text and their cosines to six decimals; ties go to the earlier example."""
        return self._best(self.cosines(np.zeros(len(term), np.int64), term, weight, 1)[0])

    def scores(self, text: np.ndarray, term: np.ndarray, times: np.ndarray, n_texts: int) -> Iterator[tuple[float, list[int]]]:
        """(score, up to three nearest examples) of every text, from its terms; `text` is sorted."""
        weight = (1 + np.log(times)) * self.idf[term]
        norm = np.sqrt(np.bincount(text, weight**2, n_texts))
        weight = weight / np.maximum(norm[text], 1e-300)
        for first in range(0, n_texts, TEXTS):
            last = min(first + TEXTS, n_texts)
            a, b = np.searchsorted(text, (first, last))
            for dots in self.cosines(text[a:b] - first, term[a:b], weight[a:b], last - first) if b > a else np.zeros((last - first, 0)):
                found, cosines = self._best(dots)
                if not len(found):
                    yield float(self.without), []
                    continue
                # The closer an example, the more it says: a copy outweighs all others.
                close = cosines / (1.01 - cosines)
                yield float(((close * self.toxic[found]).sum() + self.prior) / (close.sum() + 1)), self.ids[found[:3]].tolist()


def _term_counts(batches, column: str):
    """(ids, text, term, times) of all terms, as hashes, in runs of texts."""
    for (ids,), counts, hashes in packed.text_runs(batches, lower=True, columns=(column,), inside_word=words.LETTERS, size=WORDS):
        text = np.repeat(np.arange(len(ids)), counts)
        order = np.lexsort((hashes, text))
        text, hashes = text[order], hashes[order]
        starts = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])]) if len(text) else np.zeros(0, np.int64)
        yield ids, text[starts], hashes[starts], np.diff(np.r_[starts, len(text)])


def _term_weights(n_toxic: np.ndarray, n_clean: np.ndarray, toxic: int, clean: int) -> np.ndarray:
    """IDF of terms found in so many of the toxic and clean examples, times one plus the likelihood ratio of
    those that lean to the toxic ones."""
    seen, total = n_toxic + n_clean, toxic + clean
    idf = np.log((total + 1) / np.maximum(seen, 1))
    if not (toxic and clean):
        return idf
    part = lambda n, expected: np.where(n > 0, n * np.log(np.maximum(n, 1) / np.maximum(expected, 1e-300)), 0.0)
    share = seen / total
    ratio = 2 * (part(n_toxic, share * toxic) + part(n_clean, share * clean) + part(toxic - n_toxic, (1 - share) * toxic) + part(clean - n_clean, (1 - share) * clean))
    return idf * (1 + np.where(n_toxic * clean > n_clean * toxic, np.maximum(ratio, 0), 0))


class PackedExamples:
    """What Spark has made of the examples, as it travels to the tasks; `index()` unpacks it, once in a process."""

    def __init__(self, shards: list[dict], ids: np.ndarray, toxic: np.ndarray, neighbours: int):
        self.shards, self.ids, self.toxic, self.neighbours = shards, ids, toxic, neighbours
        self._index = None

    def index(self) -> ExampleIndex:
        if self._index is None:
            join = lambda name, kind: np.concatenate([np.zeros(0, kind), *[packed.unpack(x.pop(name), kind) for x in self.shards]])
            terms = np.concatenate([np.zeros(0, np.uint64), *[packed.unpack_sorted(x["terms"]) for x in self.shards]])
            starts = np.r_[0, np.cumsum(join("sizes", np.uint32), dtype=np.int64)]
            self._index = ExampleIndex(terms, join("idf", np.float32).astype(float), starts, join("example", np.int32), join("times", np.uint32), self.ids, self.toxic, self.neighbours)
            self.shards = None
        return self._index


def build_index(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, neighbours: int = 25) -> PackedExamples:
    """Index up to `max_examples` labelled documents, taken by a hash of their id.

    `labels` has doc_id and toxic (1 or 0; other values are ignored).  Every term of the examples is indexed.  Terms
    are counted and weighed in Spark, a share of them in each task; only posting lists come back.
    """
    spark = docs.sparkSession
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    examples = materialize(examples.withColumn("example", F.monotonically_increasing_id()), f"{new_run_dir(spark, 'toxicity')}/examples")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The smallest hashes of each text's three-word runs, which copies and most near copies have in common."""
        for (ids,), counts, hashes in packed.text_runs(batches, lower=True, columns=("example",), inside_word=words.LETTERS):
            keys, text, _ = packed.whole_windows(hashes, counts, 3)
            starts = packed.heads(text)
            least = [np.minimum.reduceat(words.mix(keys + np.uint64(k)), starts) if len(starts) else keys for k in (1, 2)]
            yield pa.RecordBatch.from_pydict({"example": ids[text[starts]], "a": least[0].view(np.int64), "b": least[1].view(np.int64)})

    # A toxic text with many copies would make all its words look toxic, so terms are weighed on one of them.
    single = examples.select("example", "text").mapInArrow(sketch, "example long, a long, b long").groupBy("a").agg(F.min("example").alias("example"), F.min("b").alias("b"))
    single = single.groupBy("b").agg(F.min("example").alias("example")).select("example").toArrow()["example"].to_numpy()
    rows = examples.select("example", "doc_id", "toxic").toArrow().sort_by("example")
    numbers, toxic = rows["example"].to_numpy(), rows["toxic"].to_numpy()
    counted = np.isin(numbers, single)
    n_shards = packed.bucket_count(spark, 1)

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, text, term, times in _term_counts(batches, "example"):
            order = np.argsort(term, kind="stable")
            number = np.searchsorted(numbers, ids)[text[order]]
            yield packed.deal(term[order], n_shards, example=number.astype(np.int32), times=times[order].astype(np.uint32))

    def weigh(table: pa.Table) -> pa.Table:
        term, example, times = packed.gather(table, example=np.int32, times=np.uint32)
        order = np.lexsort((example, term))
        term, example, times = term[order], example[order], times[order]
        starts = packed.heads(term)
        of, size = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(term)])), len(starts)
        seen = [np.bincount(of[own], minlength=size) for own in (counted[example] & (toxic[example] == y) for y in (1, 0))]
        idf = _term_weights(*seen, *(int((counted & (toxic == y)).sum()) for y in (1, 0)))
        packs = {"sizes": np.bincount(of, minlength=size).astype(np.uint32), "idf": idf.astype(np.float32), "example": example, "times": times}
        return pa.table({"bucket": table["bucket"][:1], "terms": pa.array([packed.pack_sorted(term[starts])], pa.binary()), **{k: pa.array([packed.pack(v)], pa.binary()) for k, v in packs.items()}})

    dealt = examples.select("example", "text").mapInArrow(postings, "bucket int, keys binary, example binary, times binary")
    shards = dealt.groupBy("bucket").applyInArrow(weigh, "bucket int, terms binary, sizes binary, idf binary, example binary, times binary")
    return PackedExamples(shards.toArrow().sort_by("bucket").to_pylist(), rows["doc_id"].to_numpy(), toxic, neighbours)


def with_toxicity(docs: DataFrame, examples: PackedExamples, keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` of every document (all by default) and `toxicity`, a struct of score and evidence.

    The score runs from 0 to 1; evidence holds the doc_ids of up to three nearest examples.  A text without
    any term of the examples, also a null or empty one, gets the share of toxic ones among such examples.  A column
    `toxicity` that is already there is replaced.
    """
    kept = [c for c in (keep or docs.columns) if c != "toxicity"]
    names = [f"c{k}" for k in range(len(kept))]
    source = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(kept, names, strict=True)], F.col("text").cast("string").alias("text"))

    shared = docs.sparkSession.sparkContext.broadcast(examples)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value.index()
        for batch in batches:
            rows = pa.RecordBatch.from_arrays([pa.array(np.arange(len(batch))), batch["text"]], ["row", "text"])
            scores, evidence = np.full(len(batch), float(index.without)), [[]] * len(batch)
            for ids, text, term, times in _term_counts(iter([rows]), "row"):
                at = np.minimum(np.searchsorted(index.terms, term), max(len(index.terms) - 1, 0))
                hit = index.terms[at] == term if len(index.terms) else np.zeros(len(term), bool)
                for row, found in zip(ids, index.scores(text[hit], at[hit], times[hit], len(ids)), strict=True):
                    scores[row], evidence[row] = found
            found = pa.StructArray.from_arrays([pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], ["score", "evidence"])
            yield pa.RecordBatch.from_arrays([*[batch[n] for n in names], found], [*names, "toxicity"])

    kind = T.StructType([*[f for f in source.schema if f.name in names], T.StructField("toxicity", T.StructType([T.StructField("score", T.DoubleType()), T.StructField("evidence", T.ArrayType(T.LongType()))]))])
    return source.mapInArrow(score, kind).toDF(*kept, "toxicity")


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels of documents that are not held out; one in five is, by a hash of its id."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents")
    index = build_index(docs, training_labels(read_table(spark, folder, "labels")))
    scored = with_toxicity(docs, index, keep=["doc_id"])
    return scored.select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        F.col("toxicity.evidence").alias("evidence"),
    )
