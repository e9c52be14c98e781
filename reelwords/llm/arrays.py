"""NumPy idioms that the operators use inside tasks."""

from collections.abc import Iterator

import numpy as np

# Odd 64-bit multipliers: the golden ratio, and the two of the SplitMix64 finaliser.
HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that every bit depends on all others."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def ngram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` consecutive values, in a logarithmic number of passes."""
    if len(values) < n:
        return np.empty(0, np.uint64)
    singles = values.astype(np.uint64, copy=False)
    hashes, length = singles, 1
    for bit in bin(n)[3:]:
        hashes = (
            hashes[:-length] * np.uint64(pow(HASH_BASE, length, 1 << 64))
            + hashes[length:]
        )
        length *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(HASH_BASE) + singles[length:]
            length += 1
    return mix64(hashes + np.uint64(n))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive pieces starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of some consecutive pieces: the number of its piece, and its place in that piece."""
    pieces = np.repeat(np.arange(len(sizes)), sizes)
    return pieces, np.arange(len(pieces)) - sizes_to_offsets(sizes)[pieces]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the maximal runs of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes add up to at most ``limit``; a larger element stands alone."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """The 64 bits of each value as a row of bytes, lowest bit first."""
    return np.unpackbits(
        np.ascontiguousarray(values, "<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def pack_bits(rows: np.ndarray) -> np.ndarray:
    """The inverse of ``bit_matrix``."""
    return np.packbits(rows.ravel(), bitorder="little").view("<u8")
