"""Arrays of numbers as compressed bytes, for rows that a shuffle moves."""

from __future__ import annotations

import numpy as np
import zstandard


def packed(numbers: np.ndarray) -> bytes:
    """The numbers compressed, the lowest bytes of all first: the higher ones are mostly alike."""
    return zstandard.compress(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes())


def unpacked(rows: list[bytes], kind: type = np.int32) -> np.ndarray:
    """The numbers of several packed arrays of one kind, one after another."""
    width = np.dtype(kind).itemsize
    parts = [np.frombuffer(zstandard.decompress(row), np.uint8).reshape(width, -1).T for row in rows]
    return np.ascontiguousarray(np.concatenate([np.zeros((0, width), np.uint8), *parts])).view(kind).ravel()


def packed_ranks(ranks: np.ndarray) -> bytes:
    """Numbers from 0 that are mostly small, compressed: seven bits in a byte, and as many bytes as each needs.

    Repeated sequences stay repeated bytes, so passages that recur take little room.
    """
    limits = [1 << bits for bits in (7, 14, 21, 28)]
    widths = 1 + np.searchsorted(limits, ranks, side="right").astype(np.uint8)
    digits = np.empty((len(ranks), int(widths.max(initial=1))), np.uint8)
    for k in range(digits.shape[1]):
        digits[:, k] = (ranks >> 7 * k & 127) | np.where(widths > k + 1, 128, 0)
    return zstandard.compress(digits[np.arange(digits.shape[1]) < widths[:, None]].tobytes(), 9)


def unpacked_ranks(row: bytes) -> np.ndarray:
    """The numbers that `packed_ranks` compressed."""
    digits = np.frombuffer(zstandard.decompress(row), np.uint8)
    ends = np.flatnonzero(digits < 128)
    widths = np.diff(ends, prepend=-1)
    ranks = digits[ends].astype(np.int32)
    for k in range(1, int(widths.max(initial=1))):
        longer = np.flatnonzero(widths > k)
        ranks[longer] = ranks[longer] << 7 | digits[ends[longer] - k] & 127
    return ranks
