"""Benchmark contamination detection using SimHash windows and multi-index Hamming search.

Item lengths are rounded down to a fixed series of window sizes, so each document is fingerprinted at a few sizes
rather than at every length. Every window of an item is indexed, and document windows use a stride small enough
that any copy of the item contains a full window. Each fingerprint match within the Hamming radius yields a
candidate alignment, which is verified by comparing the whole item with a document passage of the same length.
Items shorter than a shingle require an exact match and are looked up by a plain hash of their words instead.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, collect_list, inline, md5, sort_array, struct

from reelwords.llm.arrays import (
    unpack_bits,
    ngram_hashes,
    sizes_to_offsets,
    pack_bits,
    batch_slices,
    expand_segments,
)
from reelwords.llm.frames import (
    document_key,
    make_text_array_udf,
    iter_row_blocks,
    unpack_rows,
    join_on_document_key,
)
from reelwords.llm.words import TokenizedTexts, shingles
from reelwords.sources.folders import materialize

_MATCH_SCHEMA = (
    "item_id bigint, whole_item boolean, similarity double, start_word int, n_words int"
)
_WORDS_PER_FEATURE = 2
_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_FEATURE_BATCH_SIZE = 1 << 16
_PAIR_BATCH_SIZE = 1 << 20


class HammingIndex:
    """Multi-index Hamming radius search over 64-bit fingerprints (Norouzi, Punjani and Fleet, 2012).

    If two fingerprints are within the radius, at least one of their four 16-bit blocks is within ``radius // 4``.
    Each block's table therefore indexes a fingerprint under every block value within that distance of its own.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self.prints = fingerprints
        self.radius = radius
        self.tables = []
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        for block in self._blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            offsets = sizes_to_offsets(np.bincount(keys, minlength=_BLOCK_VALUES))
            self.tables.append(
                (
                    offsets.astype(np.int32),
                    (np.argsort(keys) // len(flip_masks)).astype(np.int32),
                )
            )

    @staticmethod
    def _blocks(fingerprints: np.ndarray) -> np.ndarray:
        return (
            fingerprints.view(np.uint16)
            .reshape(-1, _BLOCKS)
            .T.astype(np.intp, order="C")
        )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, stored indices) for pairs within the radius. Pairs are not deduplicated."""
        for block, (offsets, postings) in zip(self._blocks(queries), self.tables):
            bucket_starts = offsets.take(block)
            bucket_sizes = offsets.take(block + 1) - bucket_starts
            for batch in batch_slices(bucket_sizes, _PAIR_BATCH_SIZE):
                query_idx, bucket_pos = expand_segments(bucket_sizes[batch])
                query_idx += batch.start
                stored_idx = postings[bucket_starts[query_idx] + bucket_pos]
                in_radius = (
                    np.bitwise_count(queries[query_idx] ^ self.prints[stored_idx])
                    <= self.radius
                )
                yield query_idx[in_radius], stored_idx[in_radius]


def _window_stride(size: int) -> int:
    return 1 + size // 8


def choose_window_size(n_features: int) -> int:
    """Return the largest size in the series for which any ``n_features`` consecutive features contain a full window.

    Sizes grow by about 20% per step and are odd to avoid ties in the per-bit majority vote.
    """
    size = 1
    while (next_size := (size + 1 + size // 5) | 1) + _window_stride(
        next_size
    ) - 1 <= n_features:
        size = next_size
    return size


def _window_starts(
    words: TokenizedTexts, text_indices: np.ndarray, size: int, stride: int
) -> np.ndarray:
    """Return the start word index of every ``stride``-th window of ``size`` features in the selected texts."""
    max_start = words.counts[text_indices] - (_WORDS_PER_FEATURE - 1) - size
    segment_idx, window_idx = expand_segments(np.maximum(max_start // stride + 1, 0))
    return words.first[text_indices][segment_idx] + window_idx * stride


def window_fingerprints(
    words: TokenizedTexts, starts_by_size: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Compute the 64-bit SimHash of each window of word bigrams using per-bit prefix sums."""
    features = ngram_hashes(words.hashes(), _WORDS_PER_FEATURE)
    max_size = max(starts_by_size, default=0)
    # Counters are packed into 64-bit words. Prefix sums overflow into adjacent counters, but their differences do not.
    counter_dtype = np.min_scalar_type(max_size)
    fingerprints = {size: [np.empty(0, np.uint64)] for size in starts_by_size}
    for offset in range(0, len(features), _FEATURE_BATCH_SIZE):
        batch = np.append(
            np.uint64(0), features[offset : offset + _FEATURE_BATCH_SIZE + max_size]
        )
        prefix_sums = (
            unpack_bits(batch)
            .astype(counter_dtype, copy=False)
            .view(np.uint64)
            .cumsum(axis=0)
        )
        for size, all_starts in starts_by_size.items():
            starts = (
                all_starts[
                    slice(
                        *np.searchsorted(
                            all_starts, [offset, offset + _FEATURE_BATCH_SIZE]
                        )
                    )
                ]
                - offset
            )
            votes = (
                prefix_sums.take(starts + size, axis=0)
                - prefix_sums.take(starts, axis=0)
            ).view(counter_dtype)
            fingerprints[size].append(pack_bits(votes > size // 2))
    return {size: np.concatenate(parts) for size, parts in fingerprints.items()}


def weighted_similarity(
    item: Sequence[str], weights: Sequence[float], passage: Sequence[str]
) -> float:
    """Return the weighted fraction of the item's words covered by shingles that also occur in the passage.

    ``weights`` has one entry per item shingle. A word's weight is the mean weight of the shingles containing it,
    so an edit is penalised only for the words it leaves uncovered, not for every shingle that overlaps it.
    """
    kernel = np.ones(len(item) - len(weights) + 1)
    passage_shingles = set(shingles(passage, len(kernel)))
    is_covered = (
        np.convolve(
            [shingle in passage_shingles for shingle in shingles(item, len(kernel))],
            kernel,
        )
        > 0
    )
    word_weights = np.convolve(weights, kernel) / np.convolve(
        np.ones(len(weights)), kernel
    )
    return float(word_weights[is_covered].sum() / word_weights.sum())


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and the number of benchmark characters indexed per corpus scan.

    A single line of an item, such as a question without its choices, is also matched on its own if its total
    shingle weight is at least that of ``min_line_words`` words unique to that item.
    """

    radius: int = 11
    shingle_words: int = 5
    min_similarity: float = 0.8
    min_line_words: int = 8
    block_chars: int = 500_000


class _MatchTarget(NamedTuple):
    """A benchmark item or one of its lines, with its shingle weights."""

    item_id: int | None
    is_whole: bool
    text: str
    weights: Sequence[float]


def _iter_match_targets(item: Row, config: MatchConfig) -> Iterator[_MatchTarget]:
    yield _MatchTarget(item.item_id, True, item.text, item.weights)
    lines = item.text.split("\n")
    words = TokenizedTexts(lines)
    for line, start, n_words in zip(lines, words.first, words.counts):
        weights = item.weights[
            start : start + max(n_words - config.shingle_words + 1, 0)
        ]
        if (
            0 < len(weights) < len(item.weights)
            and sum(weights) > config.min_line_words - config.shingle_words
        ):
            yield _MatchTarget(item.item_id, False, line, weights)


class _ItemIndex:
    """Search index over a bounded block of benchmark items, with one Hamming index per window size."""

    def __init__(self, items: Sequence[Row], config: MatchConfig) -> None:
        self.rule = config
        self.targets = [
            target for item in items for target in _iter_match_targets(item, config)
        ]
        self.words = TokenizedTexts([target.text for target in self.targets])
        by_size = defaultdict(list)
        self.short, word_hashes = defaultdict(dict), self.words.hashes()
        for target_id, (start, n_words) in enumerate(
            zip(self.words.first.tolist(), self.words.counts.tolist())
        ):
            if n_words < max(config.shingle_words, _WORDS_PER_FEATURE):
                [target_hash] = ngram_hashes(
                    word_hashes[start : start + n_words], n_words
                ).tolist()
                self.short[n_words].setdefault(target_hash, []).append(target_id)
            else:
                by_size[choose_window_size(n_words - _WORDS_PER_FEATURE + 1)].append(
                    target_id
                )
        self.starts = {
            size: _window_starts(self.words, np.array(ids), size, 1)
            for size, ids in by_size.items()
        }
        fingerprints = window_fingerprints(self.words, self.starts)
        self.indexes = {
            size: HammingIndex(fingerprints[size], config.radius)
            for size in fingerprints
        }

    def _alignments(self, words: TokenizedTexts) -> set[tuple[int, int, int]]:
        """Return (text index, start word, target index) candidates from fingerprints within the radius."""
        all_text_ids = np.arange(len(words.counts))
        candidates = set()
        starts = {
            size: _window_starts(words, all_text_ids, size, _window_stride(size))
            for size in self.starts
        }
        for size, fingerprints in window_fingerprints(words, starts).items():
            for windows, target_windows in self.indexes[size].search(fingerprints):
                text_ids, positions = words.locate(starts[size][windows])
                target_ids, target_positions = self.words.locate(
                    self.starts[size][target_windows]
                )
                candidates.update(
                    zip(
                        text_ids.tolist(),
                        (positions - target_positions).tolist(),
                        target_ids.tolist(),
                    )
                )
        return candidates

    def _short_alignments(self, words: TokenizedTexts) -> set[tuple[int, int, int]]:
        """Return (text index, start word, target index) candidates for short targets by exact hash lookup."""
        if not self.short:
            return set()
        word_hashes, candidates = words.hashes(), set()
        for n_words, by_hash in self.short.items():
            hashes = ngram_hashes(word_hashes, n_words)
            starts = np.flatnonzero(
                np.isin(hashes, np.fromiter(by_hash, np.uint64, len(by_hash)))
            )
            text_ids, positions = words.locate(starts)
            for text_id, position, ngram_hash in zip(
                text_ids.tolist(), positions.tolist(), hashes[starts].tolist()
            ):
                if position + n_words <= words.counts[text_id]:
                    candidates.update(
                        (text_id, position, target_id)
                        for target_id in by_hash[ngram_hash]
                    )
        return candidates

    def matches(self, texts: list[str]) -> list[list[tuple]]:
        """Return each text's best verified match per item, ranking whole items above lines, then by similarity."""
        words = TokenizedTexts(texts)
        best = [{} for _ in texts]
        for text_id, start, target_id in sorted(
            self._alignments(words) | self._short_alignments(words)
        ):
            target = self.targets[target_id]
            best_rank = best[text_id].get(target.item_id, ())[1:3]
            if best_rank >= (target.is_whole, 1):
                continue
            target_words = self.words.of_text(target_id)
            passage = words.of_text(text_id, start, start + len(target_words))
            similarity = weighted_similarity(target_words, target.weights, passage)
            if (
                similarity >= self.rule.min_similarity
                and (target.is_whole, similarity) > best_rank
            ):
                best[text_id][target.item_id] = (
                    target.item_id,
                    target.is_whole,
                    similarity,
                    max(start, 0),
                    len(passage),
                )
        return [list(matches_by_item.values()) for matches_by_item in best]


def _add_shingle_weights(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return distinct (``item_id``, ``text``) rows with their shingle ``weights``, dropping items without words.

    A shingle's weight is the inverse of its count in the benchmark, which downweights boilerplate instructions
    shared by many items. An item shorter than a shingle is treated as a single shingle.
    """

    def extract_shingles(texts: list[str]) -> list[list[tuple[int, str]]]:
        words = TokenizedTexts(texts)
        lengths = words.counts.clip(1, shingle_words).tolist()
        return [
            list(enumerate(shingles(words.of_text(text_id), length)))
            for text_id, length in enumerate(lengths)
        ]

    shingles_col = make_text_array_udf(extract_shingles, "pos int, shingle string")(
        col("text")
    )
    items = (
        benchmark.select("item_id", "text").distinct().withColumn("digest", md5("text"))
    )
    occurrences = (
        items.select("digest", "text").distinct().select("digest", inline(shingles_col))
    )
    counts = occurrences.join(occurrences.groupBy("shingle").count(), "shingle")
    sorted_weights = sort_array(
        collect_list(struct("pos", (1 / col("count")).alias("weight")))
    )
    return items.join(
        counts.groupBy("digest").agg(sorted_weights["weight"].alias("weights")),
        "digest",
    ).drop("digest")


def _build_matchers(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator[Callable[[Column], Column]]:
    """Yield one UDF per bounded benchmark block that returns a text's matches against that block."""
    items = _add_shingle_weights(benchmark, config.shingle_words)
    for block in iter_row_blocks(
        items, config.block_chars, lambda item: len(item.text)
    ):
        yield make_text_array_udf(_ItemIndex(block, config).matches, _MATCH_SCHEMA)


def find_benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row for each document and each ``benchmark`` item (``item_id``, ``text``) found in it.

    The output columns are ``doc_id``, ``item_id``, ``whole_item`` (false if only a line matched), and the
    ``similarity``, ``start_word`` and ``n_words`` of the best passage, with ties going to the earliest. Matching
    ignores case and punctuation. Verbatim copies are always detected; edited copies need at least one window within
    the Hamming radius. An item shorter than a shingle, even a single common word, matches wherever its words
    appear consecutively.

    Null texts and items with no alphanumeric characters never match. Items are deduplicated, duplicate documents
    are reported separately, and null ids are preserved. The corpus is scanned once per block and never shuffled.
    """
    leaks = [
        materialize(docs.select("doc_id", inline(udf(col("text")))))
        for udf in _build_matchers(benchmark, config)
    ]
    return reduce(DataFrame.unionByName, leaks)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_benchmark_leaks``, preserving all columns."""
    keyed_docs = docs.select(struct(*document_key()).alias("doc_id"), "text")
    contaminated_keys = find_benchmark_leaks(keyed_docs, benchmark, config).select(
        "doc_id.*"
    )
    return unpack_rows(join_on_document_key(docs, contaminated_keys, "left_anti"))
