"""Scoring texts with a probabilistic suffix tree learned from the corpus.

A state of the tree is a context of up to `max_depth` words.  Contexts that come at least `min_count` times in the
training text, counted exactly over all of it, are candidates, so the tree grows with the corpus.  A candidate becomes a
state if the words that follow it diverge from those that follow its parent, the same context without its
first word, by more than one nat for each distinct next word.  A token is scored in the longest state that
ends before it.  Each state's distribution is smoothed with its parent's, in proportion to the number of
distinct words seen after it, and the root's with one count for every known word and one for all others.

Only the states travel to the tasks.  The counts of what follows them cover the whole training text and stay
dealt out by next word, where they are met by the pairs (next word, state) that occur in the texts to score.
Pairs of a very common word are dealt out by their state's last word too, so that no group grows with such a word.
Each group answers with one sum per text, and all rows that tasks exchange go in small batches.
Divergences are added up as whole numbers, so the tree does not depend on how the texts are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm import packed, words
from syncframe.sources.tables import materialize, new_run_dir, read_table

_END = np.uint64(0x5851F42D4C957F2D)
_PAIRS = "bucket int, keys binary, states binary, counts binary, run long, docs binary, sizes binary, links binary, texts binary"
_SUMS = "bucket int, run long, docs binary, sizes binary, texts binary, known binary, base binary, score binary"
_SUM_KINDS = {"texts": np.uint32, "known": np.uint32, "base": np.float64, "score": np.float64}
_SUMS_ARROW = pa.schema([("bucket", pa.int32()), ("run", pa.int64()), *((name, pa.binary()) for name in ("docs", "sizes", *_SUM_KINDS))])
#: Rows of packed arrays that a task hands over at once.  A worker was seen to hang while it wrote a large batch.
_BATCH_ROWS = 16
#: A word is common if it makes up more than this share of the training tokens, as fewer than 1,000 words can.
_COMMON = 0.001
#: Words a task gathers at once.  Each takes some twenty arrays, so a run is half as long as elsewhere.
_RUN_WORDS = packed.RUN_WORDS // 2
#: Parts in which the words of a bucket are looked up.
_SLICES = 4
#: Candidates whose sums meet in one group.
_PART = 4096
#: Steps of a nat in which divergences are added up.
_NAT = 1 << 20
#: The halves of a state's key.
_HALF, _LOWER_HALF = np.uint64(32), np.uint64(2**32 - 1)


class Tree:
    """The states of a suffix tree and counts of what follows them.

    State 0 is the root, the empty context; state k is `keys[k - 1]`.  A key holds the state's parent in its upper half
    and in its lower half the place in `words` of the word that the state adds before its parent.  Keys are sorted, so
    parents come before their children.  `common` holds the common words, sorted, and `common_counts` how often each comes
    in the training text.
    """

    def __init__(self, words: np.ndarray, keys: np.ndarray, depth: int, common: np.ndarray, common_counts: np.ndarray):
        self.words, self.keys, self.depth = words, keys, depth
        self.common, self.common_counts = common, common_counts
        self.parents = np.r_[np.uint64(0), keys >> _HALF].astype(np.int32)
        self.tokens = self.nexts = np.zeros(len(keys) + 1)

    def lines(self, states: np.ndarray) -> np.ndarray:
        """The states' ancestors from the root down to themselves; shorter lines repeat the root."""
        chain = [states]
        for _ in range(self.depth):
            chain.append(self.parents[chain[-1]])
        return np.stack(chain[::-1])

    def buckets(self, words_of: np.ndarray, states: np.ndarray, n_buckets: int) -> np.ndarray:
        """Where pairs of a next word and a state are counted; there they meet all pairs of the word with the state's ancestors but the root."""
        dealt = words_of.copy()
        at = np.flatnonzero(_place_in(self.common, words_of) >= 0)
        last = states[at]
        for _ in range(self.depth):
            up = self.parents[last]
            last = np.where(up > 0, up, last)
        dealt[at] = words.mix(words_of[at] + last.astype(np.uint64))
        return packed.bucket_of(dealt, n_buckets)

    def in_root(self, words_of: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each word comes at all, given its count in one bucket, which is all of it but for common words."""
        at = _place_in(self.common, words_of)
        return np.where(at >= 0, self.common_counts[at], counts) if len(self.common) else counts


def _tokens(counts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' tokens, each text followed by one end, and every token's place in its text."""
    sizes = counts + 1
    ends = np.cumsum(sizes) - 1
    tokens = np.full(int(sizes.sum()), _END, np.uint64)
    is_word = np.ones(len(tokens), bool)
    is_word[ends] = False
    tokens[is_word] = hashes
    return tokens, np.arange(len(tokens)) - np.repeat(ends - counts, sizes)


def _nearly_ordered(values: np.ndarray) -> np.ndarray:
    """An order of unsigned values by as many of their upper bits as fit beside a place; several times faster than argsort."""
    if not len(values):
        return np.zeros(0, np.int64)
    room = np.uint64(64 - int(values.max()).bit_length())
    places = np.uint64((1 << len(values).bit_length()) - 1)
    keys = values << room if room < 64 else np.zeros(len(values), np.uint64)
    keys &= ~places
    keys |= np.arange(len(values), dtype=np.uint64)
    keys.sort()
    keys &= places
    return keys.view(np.int64)


def _ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, sorted, and each value's place among them."""
    order = _nearly_ordered(values)
    ordered = values[order]
    if (ordered[1:] < ordered[:-1]).any():
        order = np.argsort(values)
        ordered = values[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(values), np.int32)
    place[order] = np.cumsum(fresh, dtype=np.int32) - 1
    return ordered[fresh], place


def _place_in(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key stands in a sorted array; -1 if it does not."""
    if not len(known):
        return np.full(len(keys), -1)
    order = _nearly_ordered(keys)  # sorted keys are found several times faster
    found = np.empty(len(keys), np.int64)
    found[order] = np.searchsorted(known, keys[order])
    np.minimum(found, len(known) - 1, out=found)
    return np.where(known[found] == keys, found, -1)


def _states(names: np.ndarray, number: np.ndarray, place: np.ndarray, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
    """The longest state that ends before each token, and the keys of all contexts one word longer than the tree.

    Token k is `names[number[k]]`.
    """
    word = _place_in(tree.words, names).astype(np.int32)[number]
    state = np.zeros(len(number), np.int32)
    at = np.arange(len(number))
    for depth in range(1, tree.depth + 2):  # only where the shorter context is a state
        at = at[place[at] >= depth]
        at = at[word[at - depth] >= 0]
        keys = (state[at].astype(np.uint64) << _HALF) + word[at - depth].astype(np.uint64)
        if depth <= tree.depth:
            found = _place_in(tree.keys, keys)
            at = at[found >= 0]
            state[at] = found[found >= 0] + 1
    return state, keys


def _summed(number: np.ndarray, state: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct pairs of a number and a state, sorted, the sum of their counts, and each row's pair."""
    width = np.uint64(int(state.max(initial=0)) + 1)
    pairs, group = _ranked(number.astype(np.uint64) * width + state.astype(np.uint64))
    total = np.bincount(group, counts, len(pairs)).astype(np.int64)
    number, state = np.divmod(pairs, width)
    return number.astype(np.int64), state.astype(np.int64), total, group


def _followers(word: np.ndarray, state: np.ndarray, counts: np.ndarray, tree: Tree) -> tuple[np.ndarray, ...]:
    """How often each word follows each state, counted for all states that end before it."""
    lines = tree.lines(state)
    used = np.ones(lines.shape, bool)
    used[1:] = lines[1:] != lines[:-1]
    names, number = _ranked(word)
    number, state, total, _ = _summed(np.broadcast_to(number, lines.shape)[used], lines[used], np.broadcast_to(counts, lines.shape)[used])
    return names[number], state, total


def _frequent_contexts(texts: DataFrame, min_count: int, max_depth: int) -> Tree:
    """The contexts that come before at least `min_count` training tokens.

    The words of a frequent context are frequent, and so is the context without its first word.  So each depth counts
    only what extends the contexts of the depth before.
    """
    spark = texts.sparkSession
    n_buckets = packed.bucket_count(spark)

    def frequent(table: pa.Table) -> pa.Table:
        keys, counts = packed.gather(table, counts=np.uint32)
        keys, place = _ranked(keys)
        total = np.bincount(place, counts, len(keys)).astype(np.int64)
        kept = total >= min_count
        columns = {"keys": packed.pack_sorted(keys[kept]), "counts": packed.pack(total[kept]), "tokens": int(total.sum())}
        return pa.table({name: [x] for name, x in columns.items()})

    def found(local) -> tuple[np.ndarray, np.ndarray, int]:
        """Frequent keys, sorted, their counts, and the count of all keys."""
        dealt = texts.mapInArrow(local, "bucket int, keys binary, counts binary")
        rows = dealt.groupBy("bucket").applyInArrow(frequent, "keys binary, counts binary, tokens long").toArrow().to_pydict()
        keys = np.concatenate([np.zeros(0, np.uint64), *map(packed.unpack_sorted, rows["keys"])])
        counts = np.concatenate([np.zeros(0, np.int64), *(packed.unpack(x, np.int64) for x in rows["counts"])])
        order = np.argsort(keys)
        return keys[order], counts[order], sum(rows["tokens"])

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, counts, hashes in packed.text_runs(batches, size=_RUN_WORDS, lower=True):
            keys, n = np.unique(_tokens(counts, hashes)[0], return_counts=True)
            yield from _in_batches(packed.deal(keys, n_buckets, counts=n.astype(np.uint32)))

    known, counts, n_tokens = found(count_words)
    is_common = counts > _COMMON * n_tokens
    common = known[is_common], counts[is_common]
    known = known[known != _END]  # nothing follows an end
    tree = Tree(known, np.arange(len(known), dtype=np.uint64), int(len(known) > 0), *common)
    while 0 < tree.depth < max_depth:
        shared = spark.sparkContext.broadcast(tree)

        def count_longer(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for _, counts, hashes in packed.text_runs(batches, size=_RUN_WORDS, lower=True):
                tokens, place = _tokens(counts, hashes)
                keys, n = np.unique(_states(*_ranked(tokens), place, shared.value)[1], return_counts=True)
                buckets = packed.bucket_of(words.mix(keys), n_buckets)
                order = np.argsort(buckets, kind="stable")
                yield from _in_batches(packed.deal(keys[order], n_buckets, buckets[order], counts=n[order].astype(np.uint32)))

        longer = found(count_longer)[0]
        shared.destroy()
        if not len(longer):
            break
        tree = Tree(known, np.concatenate([tree.keys, longer]), tree.depth + 1, *common)
    return tree


def _in_batches(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for first in range(0, len(rows), _BATCH_ROWS):
        yield rows.slice(first, _BATCH_ROWS)


def _pairs(names, number, state, counts, tree: Tree, n_buckets: int) -> tuple[np.ndarray, ...]:
    """Bucket, next word, state and count of the distinct pairs of a run, in order of their buckets, and each token's pair."""
    number, state, total, group = _summed(number, state, counts)
    buckets = tree.buckets(names[number], state, n_buckets)
    order = np.argsort(buckets, kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    return buckets[order], names[number][order], state[order].astype(np.uint32), total[order].astype(np.uint32), place[group]


def learn_tree(texts: DataFrame, min_count: int = 16, max_depth: int = 2) -> Tree:
    """Fit the suffix tree on every text (columns doc_id and text, without null ids)."""
    n_buckets = packed.bucket_count(texts.sparkSession, 2)
    with packed.brief_shuffles(texts.sparkSession):
        candidates = _frequent_contexts(texts, min_count, max_depth)
    shared = texts.sparkSession.sparkContext.broadcast(candidates)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, counts, hashes in packed.text_runs(batches, size=_RUN_WORDS, lower=True):
            tokens, place = _tokens(counts, hashes)
            names, number = _ranked(tokens)
            state = _states(names, number, place, shared.value)[0]
            buckets, word, state, total, _ = _pairs(names, number, state, np.ones(len(tokens), np.int64), shared.value, n_buckets)
            yield from _in_batches(packed.deal(word, n_buckets, buckets, states=state, counts=total))

    def divergence(table: pa.Table) -> pa.Table:
        word, state, counts = packed.gather(table, states=np.uint32, counts=np.uint32)
        word, state, counts = _followers(word, state.astype(np.int64), counts.astype(np.int64), shared.value)
        parent = shared.value.parents[state]
        in_parent = _counts_in(word, parent, word, state, counts)
        in_parent = np.where(parent > 0, in_parent, shared.value.in_root(word, in_parent))
        gain = np.rint(np.where(state > 0, counts * (np.log(counts) - np.log(np.maximum(in_parent, 1))), 0) * _NAT).astype(np.int64)
        order = np.argsort(state, kind="stable")
        order = order[(state[order] > 0) | (_place_in(shared.value.common, word[order]) < 0)]  # the root's common words are counted already
        heads = packed.heads(state[order])
        sums = {"tokens": np.add.reduceat(counts[order], heads), "gain": np.add.reduceat(gain[order], heads), "nexts": np.diff(np.r_[heads, len(order)])}
        state = state[order][heads]
        cuts = np.r_[packed.heads(state // _PART), len(state)]
        sums = {"states": np.diff(state, prepend=0), **sums}
        sums["states"][cuts[:-1]] = state[cuts[:-1]]
        packs = {name: pa.array([packed.pack(x[a:b].astype(np.int64)) for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()) for name, x in sums.items()}
        return pa.table({"part": pa.array(state[cuts[:-1]] // _PART, pa.int32()), **packs})

    def total(table: pa.Table) -> pa.Table:
        state = np.concatenate([np.cumsum(packed.unpack(x, np.int64)) for x in table["states"].to_pylist()])
        sums = [np.concatenate([packed.unpack(x, np.int64) for x in table[name].to_pylist()]) for name in ("tokens", "nexts", "gain")]
        found, at = np.unique(state, return_inverse=True)
        out = np.zeros((3, len(found)), np.int64)
        for into, x in zip(out, sums, strict=True):
            np.add.at(into, at, x)
        return pa.table({"state": found, "tokens": out[0], "nexts": out[1], "gain": out[2]})

    with packed.brief_shuffles(texts.sparkSession):
        dealt = texts.mapInArrow(local, "bucket int, keys binary, states binary, counts binary")
        parts = dealt.groupBy("bucket").applyInArrow(divergence, "part int, states binary, tokens binary, nexts binary, gain binary")
        stats = parts.groupBy("part").applyInArrow(total, "state long, tokens long, nexts long, gain long").toArrow()
    shared.destroy()
    tokens, nexts, gain = (np.zeros(len(candidates.parents)) for _ in range(3))
    for name, into in (("tokens", tokens), ("nexts", nexts), ("gain", gain)):
        into[stats["state"].to_numpy()] = stats[name].to_numpy()
    tokens[0] += candidates.common_counts.sum()
    nexts[0] += len(candidates.common)
    gain /= _NAT
    with np.errstate(divide="ignore", invalid="ignore"):
        gain += np.where(tokens > 0, tokens * (np.log(tokens[candidates.parents]) - np.log(tokens)), 0)
    kept = gain > nexts
    kept[0] = True
    for _ in range(candidates.depth):  # a state keeps the shorter contexts that lead to it
        kept[candidates.parents[kept]] = True
    renamed = np.cumsum(kept) - 1
    used, word = np.unique(candidates.keys[kept[1:]] & _LOWER_HALF, return_inverse=True)
    keys = (renamed[candidates.parents[1:][kept[1:]]].astype(np.uint64) << _HALF) + word.astype(np.uint64)
    tree = Tree(candidates.words[used.astype(np.int64)], keys, candidates.depth, candidates.common, candidates.common_counts)
    tree.tokens, tree.nexts = tokens[kept], nexts[kept]
    return tree


def _counts_in(word, state, words_of, states_of, counts) -> np.ndarray:
    """The count of each (word, state) in a table sorted by both; 0 if it has none."""
    if not len(words_of):
        return np.zeros(len(word))
    names = words_of[np.r_[True, words_of[1:] != words_of[:-1]]]
    width = np.int64(max(int(states_of.max()), int(state.max(initial=0))) + 1)
    table = np.searchsorted(names, words_of) * width + states_of
    at = np.minimum(np.searchsorted(names, word), len(names) - 1)
    wanted = at * width + state
    found = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return np.where((table[found] == wanted) & (names[at] == word), counts[found], 0)


def _sums_of_texts(text, known, base, score) -> dict[str, bytes]:
    """Each text once, in order, with its sums, packed."""
    text, place = _ranked(text.astype(np.uint64))
    columns = (text, *(np.bincount(place, x) for x in (known, base, score)))
    return {name: packed.pack(x.astype(kind)) for (name, kind), x in zip(_SUM_KINDS.items(), columns, strict=True)}


def score_texts(docs: DataFrame, tree: Tree) -> DataFrame:
    """Score every text; `docs` has doc_id and text without null ids, and a boolean column `train`.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (unigrams with add-one counts) and score.
    """
    n_buckets = packed.bucket_count(docs.sparkSession, 1)  # each bucket answers with a sum for nearly every text
    n_train, n_known = float(tree.tokens[0]), float(tree.nexts[0])
    shared = docs.sparkSession.sparkContext.broadcast(tree)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for (ids, train), counts, hashes in packed.text_runs(batches, size=_RUN_WORDS, lower=True, columns=("doc_id", "train")):
            tokens, place = _tokens(counts, hashes)
            text = np.repeat(np.arange(len(counts)), counts + 1)
            run, number = (part << 32) + number, number + 1
            names, number_of = _ranked(tokens)
            state = _states(names, number_of, place, shared.value)[0]
            buckets, word, state, total, pair = _pairs(names, number_of, state, train[text].astype(np.int64), shared.value, n_buckets)
            uses = pair.astype(np.uint64) * np.uint64(len(ids)) + text.astype(np.uint64)
            uses.sort()
            uses %= np.uint64(len(ids))
            links = np.bincount(pair, minlength=len(word))
            rows = packed.deal(word, n_buckets, buckets, states=state, counts=total, links=links.astype(np.uint32))
            cuts = np.r_[0, np.cumsum(links)][[*packed.heads(buckets), len(links)]]
            texts = pa.array([packed.pack(uses[a:b].astype(np.uint32)) for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())
            first = lambda x, n=len(rows): pa.array([packed.pack(x), *[None] * (n - 1)], pa.binary())
            columns = dict(zip(rows.schema.names, rows.columns, strict=True)) | {"run": pa.array([run] * len(rows), pa.int64())}
            columns |= {"docs": first(ids), "sizes": first((counts + 1).astype(np.uint32)), "texts": texts}
            yield from _in_batches(pa.RecordBatch.from_pydict({name: columns[name] for name in _names(_PAIRS)}))

    def known_chances(word: np.ndarray, state: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each pair's word comes in the training text, and the log10 of its chance after the pair's state."""
        tree = shared.value
        seen = counts > 0
        followers = _followers(word[seen], state[seen], counts[seen].astype(np.int64), tree)
        chance = None
        for at in tree.lines(state):
            n = _counts_in(word, at, *followers)
            if chance is None:
                total = tree.in_root(word, n)
                chance = (total + 1) / (n_train + n_known + 1)
            else:
                smoothed = (n + tree.nexts[at] * chance) / (tree.tokens[at] + tree.nexts[at])
                chance = np.where(at > 0, smoothed, chance)
        return total, np.log10(chance).astype(np.float32)  # sums of these end in zeros, which the shuffle compresses

    def likelihoods(table: pa.Table) -> pa.Table:
        """What a bucket's pairs add to the sums of each run's texts, by what the whole training text says about them."""
        word, state, counts = packed.gather(table, states=np.uint32, counts=np.uint32)
        total, chance = np.zeros(len(word)), np.zeros(len(word), np.float32)
        for k in range(_SLICES):  # some of the words at a time, which bounds the arrays
            at = np.flatnonzero(word % np.uint64(_SLICES) == k)
            total[at], chance[at] = known_chances(word[at], state[at].astype(np.int64), counts[at])
        known, base = total > 0, np.log10(total + 1.0)
        rows, start = [], 0
        for row in table.select(["bucket", "run", "docs", "sizes", "links", "texts"]).to_pylist():
            links = packed.unpack(row.pop("links"), np.uint32)
            pair = np.repeat(np.arange(start, start + len(links)), links)
            start += len(links)
            rows.append(row | _sums_of_texts(packed.unpack(row["texts"], np.uint32), known[pair], base[pair], chance[pair]))
        return pa.Table.from_batches(_in_batches(pa.RecordBatch.from_pylist(rows, _SUMS_ARROW)), _SUMS_ARROW)

    def documents(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda row: row["bucket"])
        ids, n_tokens = next((packed.unpack(row["docs"], np.int64), packed.unpack(row["sizes"], np.uint32)) for row in rows if row["docs"] is not None)
        sums = np.zeros((3, len(ids)))
        for row in rows:
            text, *columns = (packed.unpack(row[name], kind) for name, kind in _SUM_KINDS.items())
            for into, x in zip(sums, columns, strict=True):
                into[text] += x  # each text comes once in a row
        known, base, score = sums
        return pa.table({
            "doc_id": ids,
            "n_tokens": n_tokens.astype(np.int64),
            "n_known": known.astype(np.int64),
            "train_tokens": np.full(len(ids), int(n_train)),
            "base_score": base - n_tokens * np.log10(n_train + n_known + 1),
            "score": score,
        })

    scored = docs.select("doc_id", "text", "train").mapInArrow(local, _PAIRS).groupBy("bucket").applyInArrow(likelihoods, _SUMS)
    return scored.groupBy("run").applyInArrow(documents, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _names(schema: str) -> list[str]:
    return [x.split()[0] for x in schema.split(", ")]


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them, next to a unigram baseline.

    Documents whose id hashes to 2 modulo 7 are held out of training.  A null or empty text is its end alone.
    Documents without an id are left out.
    """
    docs = read_table(spark, folder, "documents").where("doc_id is not null")
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), (F.crc32(F.col("doc_id").cast("string")) % 7 != 2).alias("train"))
    tree = learn_tree(docs.where("train").select("doc_id", "text"))
    scored = score_texts(docs, tree)
    return scored.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 7 == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
