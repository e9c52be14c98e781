"""Vectorized NumPy helpers that compare an Arrow batch of words with all cluster centers.

Results match ``functions.distance``, whose higher-order functions are interpreted one character at a time.
That is fast enough for a table of word pairs, but too slow for comparing every word with thousands of centers.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from reelwords.functions.distance import Distance

# Compare words and centers in tiles that fit in the CPU cache, regardless of input size.
_TILE_LETTERS = 4_096
_TILE_CENTERS = 1_024
# The halving distance to most very short centers is 0, so a small first tile usually lets most words exit early.
_INITIAL_HALVING_TILE_SIZE = 64
_PAD_CODE_POINT = -1


class EncodedWords:
    """Non-empty words encoded as a flat array of code points."""

    def __init__(self, words: Sequence[str]):
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<i4")
        self.lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def by_length(
        self, max_letters: int | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Group words by length and yield each group's ordered indices and code point matrix (one row per word).

        If ``max_letters`` is set, groups are split into batches of at most that many letters, but at least one word.
        """
        for length in np.unique(self.lengths):
            group_indices = np.flatnonzero(self.lengths == length)
            batch_size = (
                max(1, max_letters // length) if max_letters else len(group_indices)
            )
            for rows in np.split(
                group_indices, range(batch_size, len(group_indices), batch_size)
            ):
                yield rows, self.letters[self.starts[rows, None] + np.arange(length)]


def _mean_distances(words: np.ndarray, centers: EncodedWords) -> np.ndarray:
    """Compute the mean distance matrix between equal-length words (rows) and centers (columns).

    Across all offsets, each word position aligns with a fixed window of a center, and the next position aligns
    with that window shifted by one. Maintaining sliding-window letter counts per center gives every word's
    match count by lookup, without iterating over offsets.
    """
    length, k = words.shape[1], len(centers.lengths)
    length_diffs = centers.lengths - length
    n_offsets = np.abs(length_diffs) + 1
    n_comparisons = n_offsets * np.minimum(centers.lengths, length)
    mismatches = np.tile(
        n_comparisons.astype(np.min_scalar_type(n_comparisons.max())), (len(words), 1)
    )

    # One bin per (letter in these words, center) pair. A final sentinel row collects entries that cannot match.
    alphabet = np.unique(words)
    center_indices = np.repeat(np.arange(k), centers.lengths)
    sentinel_bin = len(alphabet) * k
    alphabet_indices = np.searchsorted(alphabet, centers.letters)
    bins = np.where(
        alphabet.take(alphabet_indices, mode="clip") == centers.letters,
        alphabet_indices * k + center_indices,
        sentinel_bin,
    )

    def get_bins(center_positions: np.ndarray) -> np.ndarray:
        in_bounds = (center_positions >= 0) & (center_positions < centers.lengths)
        return np.where(
            in_bounds,
            bins.take(centers.starts + center_positions, mode="clip"),
            sentinel_bin,
        )

    end_offsets = np.maximum(length_diffs, 0)
    start_offsets = np.minimum(length_diffs, 0)
    in_initial_window = (
        np.arange(len(bins)) < (centers.starts + end_offsets)[center_indices]
    )
    window_counts = np.bincount(
        bins[in_initial_window], minlength=sentinel_bin + k
    ).astype(mismatches.dtype)
    for position, letter_indices in enumerate(np.searchsorted(alphabet, words.T)):
        window_counts[get_bins(position + end_offsets)] += 1
        mismatches -= window_counts.reshape(-1, k).take(letter_indices, axis=0)
        window_counts[get_bins(position + start_offsets)] -= 1
    return mismatches / n_offsets


def _iter_offset_distances(
    words: np.ndarray, centers: EncodedWords, n_offsets: np.ndarray
) -> Iterator[tuple]:
    """For each offset, yield the indices of the centers it applies to and each word's Hamming distance to them."""
    length = words.shape[1]
    for offset in range(n_offsets.max()):
        active = np.flatnonzero(n_offsets > offset)
        lengths = centers.lengths[active]
        # When all active centers are shorter than the words, only a window of each word overlaps them.
        window = (
            slice(offset, offset + lengths.max())
            if lengths.max() < length
            else slice(None)
        )
        center_positions = (
            np.arange(length)[window, None] + np.sign(lengths - length) * offset
        )
        aligned_letters = centers.letters.take(
            centers.starts[active] + center_positions, mode="clip"
        )
        aligned_letters[(center_positions < 0) | (center_positions >= lengths)] = (
            _PAD_CODE_POINT
        )
        matches = (words.T[window, :, None] == aligned_letters[:, None, :]).sum(
            axis=0, dtype=np.int32
        )
        yield active, np.minimum(lengths, length) - matches


def _stepwise_halving_distances(words: np.ndarray, centers: EncodedWords) -> np.ndarray:
    length_diffs = np.abs(centers.lengths - words.shape[1])
    divisors = np.where(length_diffs == 0, 1, 2)
    running_avg = np.zeros((len(words), len(length_diffs)), dtype=np.int64)
    for active, mismatches in _iter_offset_distances(
        words, centers, np.maximum(length_diffs, 1)
    ):
        running_avg[:, active] = (running_avg[:, active] + mismatches) // divisors[
            active
        ]
    return running_avg


def _halving_distances(words: np.ndarray, centers: EncodedWords) -> np.ndarray:
    """Compute the halving distance matrix between equal-length words (rows) and centers (columns).

    Halving and flooring at every offset is equivalent to weighting each offset twice as much as the previous one
    and flooring once. The total match weight of a letter at a given position is therefore a single lookup.
    """
    length, k = words.shape[1], len(centers.lengths)
    length_diffs = np.abs(centers.lengths - length)
    n_offsets = np.maximum(length_diffs, 1)
    upper_bound = length << int(n_offsets.max())
    if upper_bound > np.iinfo(np.int64).max:
        return _stepwise_halving_distances(words, centers)
    total_weights = np.minimum(centers.lengths, length) * ((1 << n_offsets) - 1)
    mismatches = np.tile(
        total_weights.astype(np.min_scalar_type(upper_bound)), (len(words), 1)
    )

    center_indices = np.repeat(np.arange(k), n_offsets)
    offsets = (
        np.arange(len(center_indices))
        - (np.cumsum(n_offsets) - n_offsets)[center_indices]
    )
    starts = centers.starts[center_indices]
    lengths = centers.lengths[center_indices]
    weights = (1 << offsets).astype(mismatches.dtype)
    shifts = np.sign(lengths - length) * offsets
    for position, column in enumerate(words.T):
        alphabet, letter_indices = np.unique(column, return_inverse=True)
        center_positions = position + shifts
        aligned_letters = centers.letters.take(starts + center_positions, mode="clip")
        alphabet_indices = np.searchsorted(alphabet, aligned_letters)
        is_match = (
            (center_positions >= 0)
            & (center_positions < lengths)
            & (alphabet.take(alphabet_indices, mode="clip") == aligned_letters)
        )
        match_weights = np.zeros(len(alphabet) * k, mismatches.dtype)
        np.add.at(
            match_weights,
            alphabet_indices[is_match] * k + center_indices[is_match],
            weights[is_match],
        )
        mismatches -= match_weights.reshape(-1, k).take(letter_indices, axis=0)
    return mismatches >> length_diffs.astype(mismatches.dtype)


def _best_padded_distances(words: np.ndarray, centers: EncodedWords) -> np.ndarray:
    length_diffs = np.abs(centers.lengths - words.shape[1])
    min_distances = np.full(
        (len(words), len(length_diffs)), words.shape[1], dtype=np.int64
    )
    for active, mismatches in _iter_offset_distances(words, centers, length_diffs + 1):
        min_distances[:, active] = np.minimum(min_distances[:, active], mismatches)
    return min_distances + length_diffs


_DISTANCE_MATRIX_FUNCTIONS = {
    Distance.MEAN: _mean_distances,
    Distance.HALVING: _halving_distances,
    Distance.BEST_PADDED: _best_padded_distances,
}


def find_nearest_centers(
    words: Sequence[str], centers: Sequence[str], method: Distance
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each word's nearest center and the distance to it. Ties go to the lowest index.

    A distance of 0 cannot be improved, so words that reach it are skipped in later tiles.
    """
    nearest = np.zeros(len(words), dtype=np.int64)
    distances = np.full(len(words), np.inf)
    first_tile_size = (
        min(_INITIAL_HALVING_TILE_SIZE, _TILE_CENTERS)
        if method == Distance.HALVING
        else _TILE_CENTERS
    )
    for start, stop in pairwise(
        sorted({0, *range(first_tile_size, len(centers), _TILE_CENTERS), len(centers)})
    ):
        tile, pending_rows = EncodedWords(centers[start:stop]), np.flatnonzero(
            distances
        )
        for batch_indices, letters in EncodedWords(
            [words[row] for row in pending_rows.tolist()]
        ).by_length(_TILE_LETTERS):
            rows = pending_rows[batch_indices]
            distance_matrix = _DISTANCE_MATRIX_FUNCTIONS[method](letters, tile)
            nearest_in_tile = distance_matrix.argmin(axis=1)
            min_distances = distance_matrix[np.arange(len(rows)), nearest_in_tile]
            is_nearer = min_distances < distances[rows]
            nearest[rows[is_nearer]] = start + nearest_in_tile[is_nearer]
            distances[rows[is_nearer]] = min_distances[is_nearer]
    return nearest, distances
