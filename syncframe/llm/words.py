"""Words of whole texts as 64-bit hashes, computed with numpy on Arrow's own buffers.

A word is a run of bytes other than space and the ASCII controls 0x09 to 0x0D.  UTF-8 never uses those
bytes inside a longer character, so splitting bytes equals splitting text.  A word's hash is a polynomial
over a random table of byte values, so all words of many texts take a handful of array operations and no
Python string is ever made.  Equal words have equal hashes; two different words share one with a
probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MUL = np.uint64(0x9E3779B97F4A7C15)
#: Texts are processed in runs of about this many bytes, which bounds the arrays a task holds.
CHUNK_BYTES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
#: Bytes of words: all but white space, or letters and all characters beyond ASCII.
ANY_BYTE = np.ones(256, bool)
ANY_BYTE[[32, 9, 10, 11, 12, 13]] = False
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_INVERSE = np.uint64(pow(int(_MUL), -1, 2**64))
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the multiplier and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, 2 * CHUNK_BYTES)
        for name, base in (("up", _MUL), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the 64-bit finalizer of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's borders in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    borders = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, borders.astype(np.int64)


def chunks(borders: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs [first, last) of whole texts of about `size` bytes; a longer text is a run of its own."""
    first, n = 0, len(borders) - 1
    while first < n:
        last = int(np.searchsorted(borders, borders[first] + size, side="right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


def hashed_words(raw: np.ndarray, borders: np.ndarray, lower: bool, inside_word: np.ndarray = ANY_BYTE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first byte, end byte) of every word of consecutive texts, and how many words each text has.

    `borders` are the texts' borders in `raw`; byte positions are relative to the first border.
    """
    base = int(borders[0])
    data, edges = raw[base : int(borders[-1])], borders - base
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = inside_word[data]
    begins = inside[:n].copy()
    begins[1:] &= ~inside[: n - 1]
    cuts = edges[:-1][edges[:-1] < n]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    ends_at = ~inside[1:]
    ends_at &= inside[:n]
    tails = edges[1:][edges[1:] > 0] - 1
    ends_at[tails] = inside[tails]
    ends = np.flatnonzero(ends_at) + 1
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    counts = np.diff(np.searchsorted(starts, edges))
    return hashes, starts, ends, counts


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Order-sensitive hash of every run of `size` consecutive word hashes (empty if there are fewer)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _MUL
        out += hashes[k : k + n]
    return mix(out)
