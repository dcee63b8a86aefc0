"""Words of whole columns of text, as numpy arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return. Working on the UTF-8 bytes of an Arrow column finds and hashes every word of many
documents in a few passes, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Bytes of text handled at a time; temporary arrays take about 40 times as much.
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20240701).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE, _STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Words(NamedTuple):
    """The words of a slice of documents, in order."""

    start: np.ndarray  # first byte, in `data`
    end: np.ndarray  # one past the last byte
    doc: np.ndarray  # row of the slice that holds the word
    hash: np.ndarray  # 64-bit hash of the word's bytes
    first: np.ndarray  # for each row, and one past the last, the index of its first word
    data: np.ndarray  # bytes of all rows, one after another


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) of consecutive parts of about `size` bytes; a longer text is a part of its own."""
    texts = pc.fill_null(texts, "")
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield at, texts.slice(at, to - at)
        at = to


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of every text; `lower` treats A-Z as a-z. Nulls have no words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    if offsets[0] == offsets[-1]:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64), np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, bool)  # a text begins here
    edge[offsets] = True
    before = edge[:-1].copy()
    before[1:] |= space[:-1]
    after = edge[1:].copy()
    after[:-1] |= space[1:]
    start, end = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    hashes = run_hashes(_BYTE_VALUES[data], start, end, _BASE)
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(start, end, doc, hashes, first, data)


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int = _STEP) -> np.ndarray:
    """64-bit hash of each run values[start:end], which depends on the order of the values."""
    up, down = _power_table(base, len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mixed((total[end] - total[start]) * down[start])


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value with its bits spread over all others; no two values meet."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(_STEP)
    x ^= x >> np.uint64(29)
    x *= np.uint64(_BASE)
    return x ^ (x >> np.uint64(32))


def word_runs(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every run of n consecutive words of one document."""
    at = np.arange(max(0, len(words.doc) - n + 1))
    at = at[words.doc[at] == words.doc[at + n - 1]]
    return at, run_hashes(words.hash, at, at + n)


def _power_table(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, n + 1 of them at least."""
    table = _powers.get(base)
    if table is None or len(table[0]) <= n:
        size = 1 << max(16, int(n + 1).bit_length())
        table = tuple(
            np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, b, np.uint64))]).astype(np.uint64)
            for b in (np.uint64(base), np.uint64(pow(base, -1, 2**64)))
        )
        if n > SLICE_BYTES:
            return table  # a rare long text; its table would stay in the worker for good
        _powers[base] = table
    return table


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Each document's kept words, joined by one space."""
    start, length = words.start[keep], (words.end - words.start)[keep] + 1
    ends = np.cumsum(length)
    data = np.append(words.data, np.uint8(32))
    picked = data[np.repeat(start - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]
    picked[ends - 1] = 32
    counts = np.bincount(words.doc[keep], length, len(words.first) - 1).astype(np.int64)
    # The last space of each document goes.
    last = np.cumsum(counts)[counts > 0] - 1
    picked = np.delete(picked, last)
    offsets = np.concatenate([[0], np.cumsum(np.maximum(counts - 1, 0))])
    return pa.Array.from_buffers(
        pa.large_string(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(picked)]
    ).cast(pa.string())
