"""License text detection using MinHash LSH over overlapping windows.

Templates are grouped by length. Each group's windows overlap enough that any template-length passage fits entirely
within one window, which gives a lower bound on the Jaccard similarity between that window and a template it contains.
The number of bands per group is chosen so that a pair at this bound collides with the target probability. Candidate
templates for each window are then verified by computing exact shingle containment.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from reelwords.llm.arrays import (
    ngram_hashes,
    mix64,
    sizes_to_offsets,
    batch_slices,
    expand_segments,
)
from reelwords.llm.frames import make_text_array_udf
from reelwords.llm.license_templates import LicenseTemplate, get_standard_templates
from reelwords.llm.words import TokenizedTexts, shingles

MAX_TEMPLATE_CHARS = 10_000_000

_MATCH_SCHEMA = "license string, containment double, start_word int, n_words int"
# Allow a passage to be longer than its template by this factor, to account for filled-in names and dates.
_WINDOW_SCALE_FACTOR = 1.25
_HASH_BATCH_SIZE = 1 << 20
_PRESENCE_BITS = 20


class LicenseMatch(NamedTuple):
    """A passage matching a license template, with the fraction of the template's shingles it contains."""

    license: str
    containment: float
    start_word: int
    n_words: int


@dataclass(frozen=True)
class ScanConfig:
    """Match criteria and the minimum recall required of LSH candidate retrieval."""

    shingle_words: int = 5
    min_containment: float = 0.8
    min_recall: float = 0.9999
    band_rows: int = 2

    def bands_for(self, n_shingles: int, window_size: int) -> int:
        """Return the band count needed to reach ``min_recall`` for a template with ``n_shingles`` distinct shingles."""
        min_shared = self.min_containment * n_shingles
        collision_prob = (
            min_shared / (window_size + n_shingles - min_shared)
        ) ** self.band_rows
        return (
            1
            if collision_prob >= 1
            else math.ceil(math.log1p(-self.min_recall) / math.log1p(-collision_prob))
        )


class _BandIndex:
    """LSH band index for templates with the same shingle length and window stride."""

    def __init__(
        self,
        templates: dict[int, np.ndarray],
        shingle_words: int,
        stride: int,
        config: ScanConfig,
    ) -> None:
        self.shingle_words = shingle_words
        self.stride = stride
        self.band_rows = config.band_rows
        sizes = np.array([len(hashes) for hashes in templates.values()])
        self.window = math.ceil(_WINDOW_SCALE_FACTOR * sizes.max()) + stride - 1
        n_bands = max(
            config.bands_for(len(np.unique(hashes)), self.window)
            for hashes in templates.values()
        )
        self.seeds = mix64(
            np.arange(1, n_bands * config.band_rows + 1, dtype=np.uint64)
        )
        hashes = np.concatenate(list(templates.values()))
        keys = np.concatenate(
            [
                keys.ravel()
                for _, keys in self._band_keys(
                    hashes, sizes_to_offsets(sizes)[:-1], sizes
                )
            ]
        )
        order = np.argsort(keys)
        self.keys = keys[order]
        self.templates = np.array(list(templates))[order // n_bands]
        self.is_present = np.zeros(1 << _PRESENCE_BITS, bool)
        self.is_present[hashes >> 64 - _PRESENCE_BITS] = True
        self.hashes = np.unique(hashes)

    def _band_keys(
        self, hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each batch's first window index and its band keys, one row per window."""
        for batch in batch_slices(sizes * len(self.seeds), _HASH_BATCH_SIZE):
            window_ids, offsets = expand_segments(sizes[batch])
            permuted = mix64(
                hashes[starts[batch][window_ids] + offsets, None] ^ self.seeds
            )
            signatures = np.minimum.reduceat(
                permuted, sizes_to_offsets(sizes[batch])[:-1]
            )
            yield batch.start, mix64(signatures + self.seeds).reshape(
                len(signatures), -1, self.band_rows
            ).sum(axis=2)

    def retrieve(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the text index, start word and candidate template ids for each window with a band collision."""
        n_shingles = np.maximum(words.counts - self.shingle_words + 1, 0)
        text_ids, offsets = expand_segments(-(-n_shingles // self.stride))
        offsets *= self.stride
        starts = words.first[text_ids] + offsets
        sizes = np.minimum(n_shingles[text_ids] - offsets, self.window)
        # Skip signatures for windows that share no shingle with any template, since their MinHash values cannot match.
        hits = np.flatnonzero(
            self.is_present.take((hashes >> 64 - _PRESENCE_BITS).view(np.int64))
        )
        hits = hits[np.isin(hashes[hits], self.hashes)]
        hit_windows = np.flatnonzero(
            np.searchsorted(hits, starts) < np.searchsorted(hits, starts + sizes)
        )
        for batch_start, keys in self._band_keys(
            hashes, starts[hit_windows], sizes[hit_windows]
        ):
            lower, upper = (
                np.searchsorted(self.keys, keys, side) for side in ("left", "right")
            )
            for row in np.flatnonzero((lower < upper).any(axis=1)):
                bands, key_offsets = expand_segments(upper[row] - lower[row])
                window_id = hit_windows[batch_start + row]
                candidates = self.templates[lower[row][bands] + key_offsets]
                yield int(text_ids[window_id]), int(offsets[window_id]), np.unique(
                    candidates
                ).tolist()


def _suppress_overlapping_matches(
    matches: set[tuple[int, LicenseMatch]],
) -> list[LicenseMatch]:
    """Return the best match per license by shared shingle count, dropping those mostly covered by better matches."""
    best_by_license, covered_words = {}, set()
    for _, match in sorted(
        matches, key=lambda item: (-item[0], -item[1].containment, item[1][2:], item[1])
    ):
        span = set(range(match.start_word, match.start_word + match.n_words))
        if 2 * len(span & covered_words) <= len(span):
            covered_words |= span
            best_by_license.setdefault(match.license, match)
    return sorted(best_by_license.values())


class _LicenseScanner:
    """Retrieves candidate templates with LSH and verifies them by exact shingle containment."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], config: ScanConfig
    ) -> None:
        self.rule = config
        self.licenses = [template.license for template in templates]
        self.shingles = {}
        words = TokenizedTexts([template.text or "" for template in templates])
        groups = defaultdict(dict)
        word_hashes = words.hashes()
        for template_id in np.flatnonzero(words.counts).tolist():
            length = min(config.shingle_words, int(words.counts[template_id]))
            hashes = ngram_hashes(
                word_hashes[words.first[template_id] : words.first[template_id + 1]],
                length,
            )
            self.shingles[template_id] = frozenset(
                shingles(words.of_text(template_id), length)
            )
            groups[length, 1 << max(2, len(hashes).bit_length() - 1)][
                template_id
            ] = hashes
        self.indexes = [
            _BandIndex(members, *group_key, config)
            for group_key, members in groups.items()
        ]

    def matches(self, texts: list[str]) -> list[list[LicenseMatch]]:
        """Return the license matches for each text."""
        words = TokenizedTexts(texts)
        verified = [set() for _ in texts]
        word_hashes = words.hashes()
        hashes = {
            length: ngram_hashes(word_hashes, length)
            for length in {index.shingle_words for index in self.indexes}
        }
        for index in self.indexes:
            length = index.shingle_words
            for text_id, start, candidates in index.retrieve(words, hashes[length]):
                window_shingles = shingles(
                    words.of_text(text_id, start, start + index.window + length - 1),
                    length,
                )
                for template_id in candidates:
                    shared = self.shingles[template_id].intersection(window_shingles)
                    containment = len(shared) / len(self.shingles[template_id])
                    if containment >= self.rule.min_containment:
                        offsets = [window_shingles.index(shingle) for shingle in shared]
                        span = (
                            start + min(offsets),
                            max(offsets) - min(offsets) + length,
                        )
                        verified[text_id].add(
                            (
                                len(shared),
                                LicenseMatch(
                                    self.licenses[template_id], containment, *span
                                ),
                            )
                        )
        return [
            _suppress_overlapping_matches(text_matches) for text_matches in verified
        ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    config: ScanConfig = ScanConfig(),
) -> DataFrame:
    """Return one row per document and license detected anywhere in its text.

    The output columns are ``doc_id``, ``license``, and the ``containment``, ``start_word`` and ``n_words`` of the best
    match. Containment is the fraction of a template's word shingles found in a single window; a template shorter than
    one shingle must appear in full. Matching ignores case and punctuation. When templates match the same passage,
    such as two versions of a license, the one with more shared shingles is preferred, with name as the final tiebreaker.

    Null or empty texts and templates without words produce no matches. Duplicate rows are reported separately, and
    null ids are preserved. No shuffle is needed. The templates are sent to every task, so ``ValueError`` is raised if
    their total length exceeds ``MAX_TEMPLATE_CHARS``.
    """
    templates = get_standard_templates() if templates is None else templates
    if sum(len(template.text or "") for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARS} characters; scan for them in parts"
        )
    scan_udf = make_text_array_udf(
        _LicenseScanner(templates, config).matches, _MATCH_SCHEMA
    )
    return docs.select("doc_id", inline(scan_udf(col("text"))))
