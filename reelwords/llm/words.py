"""Vectorised, case-folded word tokenization for the passage and term matching operators."""

import re
from collections.abc import Callable, Sequence

import numpy as np

from reelwords.llm.arrays import (
    HASH_BASE,
    mix64,
    sizes_to_offsets,
    batch_slices,
    find_true_runs,
)

WORD_RE = re.compile(r"[^\W_]+")

_CHAR_BATCH_SIZE = 1 << 15


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return one code point array of the case-folded texts, each wrapped in newlines, and the offset of each text."""
    casefolded = [f"\n{text.casefold()}\n" for text in texts]
    code_points = np.frombuffer("".join(casefolded).encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets(
        np.fromiter(map(len, casefolded), np.int64, len(casefolded))
    )


def classify_code_points(
    code_points: np.ndarray, predicate: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply a ``numpy.strings`` character predicate to code points using a lookup table."""
    return predicate(
        np.arange(code_points.max(initial=0) + 1, dtype="<u4").view("<U1")
    ).take(code_points)


class TokenizedTexts:
    """A batch of texts split into words (maximal alphanumeric runs), indexed consecutively across all texts.

    Word ``i`` is ``points[starts[i]:ends[i]]``, and text ``t`` has ``counts[t]`` words starting at ``first[t]``.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        self.points, self.text_offsets = to_code_points(texts)
        self.starts, self.ends = find_true_runs(
            classify_code_points(self.points, np.strings.isalnum)
        )
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit polynomial hash of each word, computed in batches from differences of prefix sums."""
        hashes = np.empty(len(self.starts), np.uint64)
        spans = np.diff(self.ends, prepend=0)
        powers = np.full(
            max(_CHAR_BATCH_SIZE, spans.max(initial=0)), HASH_BASE, np.uint64
        ).cumprod()
        for batch in batch_slices(spans, _CHAR_BATCH_SIZE):
            offset = self.starts[batch.start] - 1
            starts = self.starts[batch] - offset
            ends = self.ends[batch] - offset
            prefix_sums = (
                powers[: ends[-1]] * self.points[offset : offset + ends[-1]]
            ).cumsum()
            # Scale every word to the same starting power so that its hash does not depend on its position.
            hashes[batch] = (
                prefix_sums.take(ends - 1) - prefix_sums.take(starts - 1)
            ) * powers.take(len(powers) - starts)
        return mix64(hashes * np.uint64(pow(HASH_BASE, -len(powers), 1 << 64)))

    def locate(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map global word indices to their text indices and their positions within those texts."""
        text_indices = np.searchsorted(self.first, word_indices, "right") - 1
        return text_indices, word_indices - self.first[text_indices]

    def _stretch(self, start: int, end: int) -> str:
        return self.points[start:end].tobytes().decode("utf-32-le")

    def spelled(self, start: int, stop: int) -> list[str]:
        """Return the words with global indices in ``[start, stop)`` as strings."""
        return (
            WORD_RE.findall(self._stretch(self.starts[start], self.ends[stop - 1]))
            if start < stop
            else []
        )

    def of_text(
        self, text_idx: int, start: int = 0, stop: int | None = None
    ) -> list[str]:
        """Return the words of one text, optionally limited to positions ``[start, stop)`` within that text."""
        first = int(self.first[text_idx])
        count = int(self.counts[text_idx])
        return self.spelled(
            first + max(start, 0),
            first + (count if stop is None else min(max(stop, 0), count)),
        )

    def surroundings(
        self, word_idx: int, text_idx: int, radius: int
    ) -> tuple[str, int, int]:
        """Return a word's context, up to ``radius`` words on each side, and the word's start and end offsets in it."""
        start = (
            self.ends[word_idx - radius - 1]
            if word_idx - radius > self.first[text_idx]
            else self.text_offsets[text_idx]
        )
        end = (
            self.starts[word_idx + radius + 1]
            if word_idx + radius + 1 < self.first[text_idx + 1]
            else self.text_offsets[text_idx + 1]
        )
        return (
            self._stretch(start, end),
            int(self.starts[word_idx] - start),
            int(self.ends[word_idx] - start),
        )


def shingles(words: Sequence[str], n: int) -> list[str]:
    """Return all word n-grams as space-separated strings."""
    return [" ".join(words[start : start + n]) for start in range(len(words) - n + 1)]
