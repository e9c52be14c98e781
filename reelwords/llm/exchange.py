"""Distributed exchange clustering of words into classes (Martin, Liermann and Ney, 1998).

A *unit* is either one of the most frequent words (the core vocabulary) or a suffix bucket grouping other words.
Tasks count unit bigrams into a fixed-size matrix, and units are moved between classes until the likelihood of a
class bigram model converges. Each sufficiently frequent non-core word is then reassigned: tasks collect the
classes of its neighbours and pick the class with the highest gain. Rarer words keep their suffix bucket's class.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from reelwords.llm.arrays import sizes_to_offsets
from reelwords.llm.frames import to_binary_column, from_binary_column
from reelwords.llm.packed_rows import unpack_slices
from reelwords.llm.token_blocks import (
    TokenBlock,
    TokenBlocks,
    decode_block_tokens,
    decode_block_words,
    iter_blocks,
)
from reelwords.llm.tokens import (
    END_TOKEN,
    N_SUFFIX_BUCKETS,
    is_broadcastable_word,
    lookup_indices,
)
from reelwords.sources.tables import create_local_dataframe

_MAX_SWEEPS = 10
_MIN_LIKELIHOOD_GAIN = 1e-6
_NEIGHBOURS_SCHEMA = pa.schema({"word": pa.string(), "neighbours": pa.binary()})
_REASSIGN_BATCH_SIZE = 10_000


def _map_words_to_units(words: pa.RecordBatch, core_vocab: pa.Array) -> np.ndarray:
    core_indices = lookup_indices(words["word"], core_vocab)
    return np.where(
        core_indices >= 0,
        core_indices,
        len(core_vocab) + words["pool"].to_numpy().astype(np.int64),
    )


def _count_unit_bigrams(blocks: TokenBlocks, core_vocab: pa.Array) -> np.ndarray:
    """Return the unit bigram count matrix. The first token of each text is counted as following ``END_TOKEN``."""
    n_units = len(core_vocab) + N_SUFFIX_BUCKETS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros(n_units * n_units, np.int64)
        for block in iter_blocks(batches):
            units = _map_words_to_units(decode_block_words(block), core_vocab).take(
                decode_block_tokens(block)
            )
            np.add.at(matrix, np.roll(units, 1) * n_units + units, 1)
        cells = np.flatnonzero(matrix)
        rows, sizes = np.unique(cells // n_units, return_counts=True)
        lists = (
            pa.ListArray.from_arrays(sizes_to_offsets(sizes), values)
            for values in (cells % n_units, matrix[cells])
        )
        yield pa.record_batch([rows, *lists], ["unit", "followers", "counts"])

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        row = np.zeros(n_units, np.int64)
        for batch in batches:
            np.add.at(
                row,
                batch["followers"].flatten().to_numpy(),
                batch["counts"].flatten().to_numpy(),
            )
        yield pa.record_batch({"unit": [key[0].as_py()], "counts": [row.tobytes()]})

    tokenized = blocks.rows.select("words", "counts", "tokens")
    partials = tokenized.mapInArrow(
        count_partition, "unit bigint, followers array<bigint>, counts array<bigint>"
    )
    bigrams = np.zeros((n_units, n_units))
    for unit, counts in (
        partials.groupBy("unit")
        .applyInArrow(merge_counts, "unit bigint, counts binary")
        .collect()
    ):
        bigrams[unit] = np.frombuffer(counts, np.int64)
    return bigrams


def _x_log_x(values: np.ndarray) -> np.ndarray:
    return values * np.log(np.maximum(values, 1))


def aggregate_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Sum unit bigram counts by class."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def run_exchange_clustering(bigrams: np.ndarray, n_classes: int) -> np.ndarray:
    """Return each unit's class, greedily moving one unit at a time to maximise the bigram likelihood.

    Class 0 is reserved for unit 0. The other units are initially assigned round-robin in descending frequency order.
    """
    unit_counts = bigrams.sum(axis=1)
    by_frequency = 1 + np.argsort(-unit_counts[1:], kind="stable")
    classes = np.zeros(len(bigrams), np.int64)
    classes[by_frequency] = 1 + np.arange(len(by_frequency)) % (n_classes - 1)
    joint = aggregate_class_bigrams(bigrams, classes, n_classes)
    for _ in range(_MAX_SWEEPS):
        previous_classes = classes.copy()
        for unit in by_frequency[unit_counts[by_frequency] > 0]:
            current_class = classes[unit]
            self_loops = bigrams[unit, unit]
            right, left = (
                np.bincount(classes, counts, n_classes)
                for counts in (bigrams[unit], bigrams[:, unit])
            )
            right[current_class] -= self_loops
            left[current_class] -= self_loops
            _update_class_counts(joint, current_class, -left, -right, -self_loops)
            gains = _insertion_gains(joint, left, right, self_loops)
            best = 1 + gains[1:].argmax()
            classes[unit] = (
                best
                if gains[best] > gains[current_class] + _MIN_LIKELIHOOD_GAIN
                else current_class
            )
            _update_class_counts(joint, classes[unit], left, right, self_loops)
        if (classes == previous_classes).all():
            break
    return classes


def _update_class_counts(
    joint: np.ndarray,
    target: int,
    left: np.ndarray,
    right: np.ndarray,
    self_loops: float,
) -> None:
    joint[target] += right
    joint[:, target] += left
    joint[target, target] += self_loops


def _insertion_gains(
    joint: np.ndarray, left: np.ndarray, right: np.ndarray, self_loops: float
) -> np.ndarray:
    """Return the exact log-likelihood gain, per class, of adding a unit with the given neighbour counts."""
    baseline = _x_log_x(joint)
    diagonal = joint.diagonal()
    gains = (_x_log_x(joint + right) - baseline).sum(axis=1) + (
        _x_log_x(joint + left[:, None]) - baseline
    ).sum(axis=0)
    gains += _x_log_x(diagonal + left + right + self_loops) + baseline.diagonal()
    gains -= _x_log_x(diagonal + left) + _x_log_x(diagonal + right)
    class_counts = joint.sum(axis=1) + left
    return gains - 2 * (
        _x_log_x(class_counts + right.sum() + self_loops) - _x_log_x(class_counts)
    )


def _collect_neighbour_classes(
    block: TokenBlock, core_vocab: pa.Array, unit_classes: np.ndarray
) -> pa.RecordBatch:
    """Return each word with the left and right neighbour classes of its occurrences, one byte per class.

    Core words get an empty value.
    """
    words = decode_block_words(block)
    tokens = decode_block_tokens(block)
    units = _map_words_to_units(words, core_vocab)
    classes = unit_classes[units].take(tokens)
    is_non_core = units >= len(core_vocab)
    positions = np.flatnonzero(is_non_core.take(tokens))
    class_pairs = classes[positions - 1] | classes[positions + 1].astype(np.uint16) << 8
    by_word = np.sort(tokens[positions].astype(np.int64) << 16 | class_pairs).astype(
        "<u2"
    )
    sizes = np.where(is_non_core, 2 * words["n"].to_numpy(), 0)
    return pa.record_batch(
        [words["word"], to_binary_column(by_word.view(np.uint8), sizes)],
        schema=_NEIGHBOURS_SCHEMA,
    )


def _reassign_words(
    batches: Iterator[pa.RecordBatch], affinity: np.ndarray, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Assign each frequent word to the class with the highest gain. Rows for the same word must be contiguous.

    A single word's count is small relative to a class, so the gain is approximated by summing the class's
    ``affinity`` to the word's neighbours.
    """
    width = 2 * len(affinity)
    gains = np.vstack([affinity, affinity.T])[:, 1:]

    def assign_classes(words: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        is_frequent = counts.sum(axis=1) >= 2 * min_count
        best_classes = 1 + (counts[is_frequent] @ gains).argmax(axis=1)
        return pa.record_batch(
            {
                "word": words.filter(is_frequent),
                "word_class": best_classes.astype(np.int32),
            }
        )

    pending_word = pa.array([], pa.string())
    pending_counts = np.zeros((0, width))
    for batch in batches:
        encoded = pa.concat_arrays(
            [pending_word, batch["word"].cast(pa.string())]
        ).dictionary_encode()
        classes, sizes = from_binary_column(batch["neighbours"])
        word_ids = np.repeat(
            encoded.indices.to_numpy()[len(pending_word) :].astype(np.int64), sizes
        )
        cells = word_ids * width + classes + np.tile([0, width // 2], len(classes) // 2)
        counts = (
            np.bincount(cells, minlength=len(encoded.dictionary) * width)
            .reshape(-1, width)
            .astype(float)
        )
        counts[: len(pending_word)] += pending_counts
        yield assign_classes(encoded.dictionary[:-1], counts[:-1])
        pending_word = encoded.dictionary[-1:]
        pending_counts = counts[-1:]
    yield assign_classes(pending_word, pending_counts)


def _reassign_bucket(
    slices: pa.Table, affinity: np.ndarray, min_count: int
) -> pa.Table:
    """Run ``_reassign_words`` on one word bucket's ``_collect_neighbour_classes`` output from all blocks."""
    rows, _ = unpack_slices(slices["piece"], _NEIGHBOURS_SCHEMA)
    word_ids = rows["word"].dictionary_encode().indices.to_numpy()
    sizes = pc.binary_length(rows["neighbours"]).to_numpy()
    indices = np.flatnonzero(
        (np.bincount(word_ids, sizes) >= 2 * min_count)[word_ids] & (sizes > 0)
    )
    indices = indices[np.argsort(word_ids[indices])]
    batches = (
        rows.take(indices[i : i + _REASSIGN_BATCH_SIZE])
        for i in range(0, len(indices), _REASSIGN_BATCH_SIZE)
    )
    return pa.Table.from_batches(_reassign_words(batches, affinity, min_count))


@dataclass(frozen=True)
class ExchangeConfig:
    """Number of classes, core vocabulary size, and minimum count for a word to be clustered individually."""

    n_classes: int = 64
    core_words: int = 1_024
    min_count: int = 20

    def __post_init__(self) -> None:
        if not 2 <= self.n_classes <= 256:
            raise ValueError("n_classes must be between 2 and 256")


def cluster_words(
    blocks: TokenBlocks, counts: DataFrame, config: ExchangeConfig
) -> tuple[DataFrame, np.ndarray]:
    """Return the ``word_class`` of ``END_TOKEN`` and each frequent ``word``, plus the class of each suffix bucket.

    ``counts`` must contain every ``word`` in ``blocks`` with its count ``n``.
    """
    frequent = counts.filter(
        (col("n") >= config.min_count)
        & (col("word") != END_TOKEN)
        & is_broadcastable_word()
    )
    core_vocab = pa.array(
        [
            END_TOKEN,
            *(
                row.word
                for row in frequent.orderBy(desc("n"), "word").take(config.core_words)
            ),
        ]
    )
    bigrams = _count_unit_bigrams(blocks, core_vocab)
    classes = run_exchange_clustering(bigrams, config.n_classes).astype(np.uint8)
    joint = aggregate_class_bigrams(bigrams, classes, config.n_classes) + 0.5
    affinity = np.log(
        joint * joint.sum() / np.outer(joint.sum(axis=1), joint.sum(axis=0))
    )

    schema = "word string, word_class int"
    min_count = config.min_count
    neighbours = blocks.pieces(
        lambda block: _collect_neighbour_classes(block, core_vocab, classes), "tokens"
    )
    reassigned = neighbours.groupBy("bucket").applyInArrow(
        lambda slices: _reassign_bucket(slices, affinity, min_count), schema
    )
    core_classes = create_local_dataframe(
        counts.sparkSession, zip(core_vocab.to_pylist(), classes.tolist()), schema
    )
    return core_classes.unionByName(reassigned), classes[len(core_vocab) :]
