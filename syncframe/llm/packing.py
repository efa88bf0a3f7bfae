"""Packing tokenized documents into training sequences with as little waste as possible.

Only the histogram of piece lengths decides how well they pack, and it has at most one entry per length.  A
configuration is a multiset of lengths that fits in a sequence.  The linear program "cover every length's
count with as few configurations as possible" is solved by multiplicative weights: lengths that are still
uncovered weigh more, and a knapsack over those weights finds the best configuration each time.  Whole parts
of the solution are used as they are; what rounding leaves is filled up length by length.  The pieces then
take their places in parallel, by their rank among pieces of the same length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from syncframe.sources.tables import materialize, new_run_dir, read_table

#: White space next to white space, or other than space and newline: such texts aren't cut at their spaces.
_UNEVEN_SPACE = re.compile(r"[^\S \n]|[ \n]{2}")
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


#: The split pattern of byte-level tokenizers.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _merge_ranks(tokenizer_file: str) -> dict[bytes, int] | None:
    """Byte strings of a byte-level vocabulary whose ids rise in the order of its merges; None for any other."""
    with open(tokenizer_file, encoding="utf-8") as f:
        stored = json.load(f)
    vocabulary, added = stored["model"]["vocab"], {x["content"] for x in stored["added_tokens"]}
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in stored["model"]["merges"]]
    if [vocabulary[a + b] for a, b in merges] != list(range(256, 256 + len(merges))):
        return None
    # The vocabulary shows printable Latin-1 bytes as themselves and all others as characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    names = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    return {bytes(names[c] for c in token): i for token, i in vocabulary.items() if token not in added}


class _Pieces(dict):
    """Token ids of words with the white space before them, as little-endian bytes; kept for the next text."""

    MOST = 400_000

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        ranks = _merge_ranks(tokenizer_file)
        # The same vocabulary in tiktoken encodes several times faster.
        self.fast = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}) if ranks else None

    def encode(self, text: str) -> bytes:
        if self.fast and not any(x in text for x in self.special):
            return np.array(self.fast.encode_ordinary(text), "<u4").tobytes()
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.MOST:
            self.clear()
        ids = self[word] = self.encode(word if word[:1] == "\n" else " " + word)
        return ids

    def of_text(self, text: str) -> bytes:
        """A byte-level tokenizer never joins a word with the space after it, so words can be looked up one by one.

        tiktoken encodes a whole text faster than that.
        """
        if self.fast or _UNEVEN_SPACE.search(text):
            return self.encode(text)
        first, *rest = text.replace("\n", " \n").split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Tokenize documents and cut those of more than `capacity` tokens, counting the end token.

    `tokenizer_file` is the JSON file of a byte-level tokenizer, which every executor can open.  Returns one
    row per piece: doc_id, piece, start, length, ids_crc32 (of the ids as little-endian 32-bit numbers) and,
    if asked for, the ids.  The first piece of a cut document holds what full pieces leave.  A null text
    counts as empty and is its end token alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = _Pieces(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = known.of_text(text.as_py() or "") + end
                n = len(ids) // 4
                starts = [0, *range((n - 1) % capacity + 1, n, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n], strict=True)):
                    own = ids[4 * a : 4 * b]
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(own), np.frombuffer(own, "<u4") if with_ids else None))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())][: 5 + with_ids]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=False)], ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(cut, _PIECES + (", ids array<long>" if with_ids else ""))


def _best_configuration(value: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How often each length occurs in the configuration of the highest total value (an unbounded knapsack)."""
    capacity = len(value) - 1
    lengths = np.flatnonzero((value > 0) & (most > 0))
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        fits = lengths[: np.searchsorted(lengths, room, "right")]
        if len(fits):
            totals = best[room - fits] + value[fits]
            k = int(totals.argmax())
            best[room], choice[room] = totals[k], fits[k]
    counts, room = np.zeros(capacity + 1, np.int64), capacity
    while room > 0 and choice[room]:
        counts[choice[room]] += 1
        room -= choice[room]
    return counts


def plan_configurations(histogram: np.ndarray, rounds: int = 400) -> list[tuple[np.ndarray, int]]:
    """Configurations and how many sequences use each, for `histogram[length]` pieces of every length.

    The pieces of the configurations add up to the histogram exactly.
    """
    left = histogram.astype(np.int64).copy()
    capacity = len(left) - 1
    plan = [((np.arange(capacity + 1) == capacity).astype(np.int64), int(left[capacity]))]
    left[capacity] = 0
    wanted = left.astype(float)
    some = wanted > 0
    least = max(1.0, (np.arange(capacity + 1) * wanted).sum() / capacity)
    covered, solution = np.zeros(capacity + 1), {}
    for _ in range(rounds if some.any() else 0):
        short = np.where(some, covered / np.maximum(wanted, 1), np.inf)
        # A length's price falls with the share of its pieces that is covered so far.
        price = np.where(some, np.exp(-12 * (short - short.min())) * np.arange(capacity + 1), 0)
        counts = _best_configuration(price, left)
        step = min(least / 50, (wanted[counts > 0] / counts[counts > 0]).min())
        solution[counts.tobytes()] = solution.get(counts.tobytes(), 0.0) + step
        covered += step * counts
        if (covered >= wanted)[some].all():
            break
    # Rounding leaves odd pieces; with a smaller share of the solution in use they find more room.
    plans = [_round_plan(left.copy(), solution, share) for share in (1.0, 0.75, 0.5)]
    return plan + min(plans, key=lambda p: sum(times for _, times in p))


def _round_plan(left: np.ndarray, solution: dict[bytes, float], share: float) -> list[tuple[np.ndarray, int]]:
    """Whole uses of a share of the fractional solution, and configurations for the pieces still left."""
    capacity, plan = len(left) - 1, []

    def use(counts: np.ndarray, times: int) -> None:
        if times > 0:
            plan.append((counts, times))
            left[:] -= counts * times

    for key, times in sorted(solution.items(), key=lambda x: (-x[1], x[0])):
        counts = np.frombuffer(key, np.int64)
        used = counts > 0
        use(counts, min(int(share * times), int((left[used] // counts[used]).min())))
    while left.any():
        # The longest piece left, filled up as far as the pieces at hand allow.
        counts, room = np.zeros(capacity + 1, np.int64), capacity
        while room:
            fits = np.flatnonzero(left[: room + 1] > counts[: room + 1])
            if not len(fits):
                break
            counts[fits[-1]] += 1
            room -= fits[-1]
        used = counts > 0
        use(counts, int((left[used] // counts[used]).min()))
    return plan


def _places(plan: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, ...]:
    """For runs of ranks of one length: (length, first rank, pieces per sequence, first sequence, offset)."""
    rows, first, sequence = [], {}, 0
    for counts, times in plan:
        offset = 0
        for length in np.flatnonzero(counts)[::-1].tolist():
            n = int(counts[length])
            rows.append((length, first.get(length, 0), n, sequence, offset))
            first[length] = first.get(length, 0) + n * times
            offset += n * length
        sequence += times
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 5).T)


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, length of at most `capacity`, other columns).

    Every sequence is filled from offset 0 without gaps.  `pieces` is read three times, so it should be a
    written table.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        histogram[length] = n
    lengths, firsts, per, sequences, offsets = _places(plan_configurations(histogram))
    keys = lengths * (1 << 50) + firsts

    # A length may be very common, so its pieces are ranked in blocks, which then follow one another.
    n_blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocked = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_blocks)))
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocked.groupBy("length", "_block").count().select("length", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    order = Window.partitionBy("length", "_block").orderBy("doc_id", "piece", "ids_crc32")
    ranked = blocked.withColumn("_rank", F.row_number().over(order) - 1).join(starts, ["length", "_block"])
    ranked = ranked.select(*pieces.columns, (F.col("_rank") + F.col("_start")).alias("_rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["_rank"].to_numpy()
            at = np.searchsorted(keys, length * (1 << 50) + rank, "right") - 1
            rank = rank - firsts[at]
            own = batch.drop_columns(["_rank"])
            own = own.append_column("sequence_id", pa.array(sequences[at] + rank // per[at]))
            yield own.append_column("offset", pa.array(offsets[at] + rank % per[at] * length))

    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{kind}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most `capacity` tokens, one row per piece."""
    pieces = materialize(token_pieces(docs, tokenizer_file, capacity), f"{new_run_dir(docs.sparkSession, 'packing')}/pieces")
    return pack_pieces(pieces, capacity)


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens of the byte-level tokenizer in $TOKENIZER_DIR."""
    return pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
