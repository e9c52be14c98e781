"""Block storage for texts that are tokenized once and reused across passes of the class-based language model.

A *block* is a dictionary-encoded chunk of texts: a vocabulary, plus each token as an index into it. The vocabulary
is sorted by hash, so each hash *bucket* is a contiguous slice, called a *piece*. Word counts and lookups shuffle
these slices. This avoids one row per token, and even the most frequent word appears only once per block.
Most words in a block are rare, so its vocabulary is large; it is compressed on disk and in every shuffle.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, monotonically_increasing_id

from reelwords.functions.packing import compress_array, decompress_array
from reelwords.llm.arrays import HASH_BASE, mix64, sizes_to_offsets, run_start_mask
from reelwords.llm.frames import from_binary_column, map_chunks
from reelwords.llm.packed_rows import pack_slices, unpack_slices
from reelwords.llm.tokens import (
    END_TOKEN,
    N_SUFFIX_BUCKETS,
    TOKEN_CHUNK_BYTES,
    hash_suffixes,
    tokenize,
)
from reelwords.sources.folders import LARGE_ROW_WRITE_OPTIONS, ScratchSpace

TokenBlock = dict[str, pa.Scalar]

_BLOCK_SCHEMA = "doc_ids array<bigint>, sizes array<int>, tokens binary, counts binary, words binary"
_WORDS_SCHEMA = pa.schema(
    {"word": pa.string(), "pool": pa.uint16(), "hash": pa.uint16()}
)
_WORD_COUNTS_SCHEMA = pa.schema({"word": pa.string(), "n": pa.int32()})
_HASH_BITS = 16
# Each bucket holds roughly this many blocks' worth of words.
_BLOCKS_PER_BUCKET = 12


def _hash_words(words: pa.Array) -> np.ndarray:
    """Compute a short polynomial hash of each word from prefix sums over the concatenated bytes."""
    word_bytes, lengths = from_binary_column(words)
    offsets = sizes_to_offsets(lengths)
    powers = np.full(len(word_bytes) + 1, HASH_BASE, np.uint64).cumprod()
    prefix_sums = np.zeros(len(powers), np.uint64)
    np.cumsum(powers[:-1] * word_bytes, out=prefix_sums[1:])
    word_sums = np.diff(prefix_sums[offsets]) * powers[len(word_bytes) - offsets[:-1]]
    return (
        mix64(word_sums * np.uint64(pow(HASH_BASE, -len(word_bytes), 1 << 64)))
        >> (64 - _HASH_BITS)
    ).astype(np.uint16)


def _assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes.astype(np.int64) * n_buckets) >> _HASH_BITS


def assign_word_pools(words: pa.Array) -> np.ndarray:
    """Return each word's pool: its suffix hash bucket, or ``N_SUFFIX_BUCKETS`` for ``END_TOKEN``."""
    return np.where(pc.equal(words, END_TOKEN), N_SUFFIX_BUCKETS, hash_suffixes(words))


def _order_by_frequency(counts: np.ndarray) -> np.ndarray:
    """Return word indices by descending frequency. Token IDs follow this order, so most are small and compress well."""
    return np.argsort(-counts, kind="stable")


def _encode_block(rows: pa.RecordBatch) -> dict:
    words, tokens, sizes = tokenize(rows["text"])
    hashes = _hash_words(words)
    hash_order = np.argsort(hashes, kind="stable")
    ranks = np.empty(len(words), np.int32)
    counts = np.bincount(tokens).astype(np.int32)[hash_order]
    ranks[hash_order[_order_by_frequency(counts)]] = np.arange(len(words))
    vocabulary = pa.record_batch(
        [words, assign_word_pools(words), hashes], schema=_WORDS_SCHEMA
    ).take(hash_order)
    return {
        "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
        "sizes": pa.ListArray.from_arrays([0, len(rows)], pa.array(sizes, pa.int32())),
        "tokens": [compress_array(ranks.take(tokens))],
        "counts": [compress_array(counts)],
        "words": pack_slices(vocabulary, [0, len(vocabulary)]),
    }


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBlock]:
    """Yield each row of the record batches as a ``TokenBlock``."""
    for batch in batches:
        for values in zip(*batch.columns):
            yield dict(zip(batch.schema.names, values))


def decode_block_words(block: TokenBlock) -> pa.RecordBatch:
    """Return each ``word`` in a block with its count ``n`` and its ``pool``; see ``assign_word_pools``."""
    words, _ = unpack_slices([block["words"]], _WORDS_SCHEMA)
    return words.append_column(
        "n", pa.array(decompress_array(block["counts"], np.int32))
    )


def decode_block_tokens(block: TokenBlock) -> np.ndarray:
    """Return a block's tokens as indices into the vocabulary from ``decode_block_words``."""
    return _order_by_frequency(decompress_array(block["counts"], np.int32)).take(
        decompress_array(block["tokens"], np.int32)
    )


def _merge_word_counts(slices: pa.Table) -> pa.Table:
    partial_counts, _ = unpack_slices(slices["piece"], _WORD_COUNTS_SCHEMA)
    encoded = partial_counts["word"].dictionary_encode()
    totals = np.bincount(encoded.indices.to_numpy(), partial_counts["n"].to_numpy())
    return pa.table({"word": encoded.dictionary, "n": totals.astype(np.int64)})


@dataclass(frozen=True)
class TokenBlocks:
    """Materialized token blocks. Each of the ``rows`` has a ``block`` ID, ``doc_ids``, ``sizes`` and a packed payload.

    The payload consists of ``tokens``, ``words`` and the word ``counts``, which are required to decode the other two.
    """

    rows: DataFrame
    n_buckets: int

    @classmethod
    def store(cls, texts: DataFrame, scratch: ScratchSpace) -> "TokenBlocks":
        """Tokenize and materialize rows with a bigint ``doc_id`` and a non-null ``text``."""
        blocks = map_chunks(texts, _encode_block, _BLOCK_SCHEMA, TOKEN_CHUNK_BYTES)
        # Materialize the rows so the generated block IDs stay stable.
        rows = scratch.store(
            blocks.withColumn("block", monotonically_increasing_id()),
            LARGE_ROW_WRITE_OPTIONS,
        )
        target_buckets = max(
            4 * texts.sparkSession.sparkContext.defaultParallelism,
            math.ceil(rows.count() / _BLOCKS_PER_BUCKET),
        )
        return cls(rows, min(target_buckets, 1 << _HASH_BITS))

    def pieces(
        self, map_fn: Callable[[TokenBlock], pa.RecordBatch], *extra_cols: str
    ) -> DataFrame:
        """Apply ``map_fn`` to each block and slice its output by bucket into rows of ``block, bucket, piece``.

        ``map_fn`` must return one row per vocabulary word. ``extra_cols`` lists the columns it reads besides
        ``words`` and ``counts``. Use ``unpack_slices`` to decode ``piece``.
        """
        n_buckets = self.n_buckets

        def split_by_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_blocks(batches):
                word_rows = map_fn(block)
                buckets = _assign_buckets(
                    decode_block_words(block)["hash"].to_numpy(), n_buckets
                )
                starts = np.flatnonzero(run_start_mask(buckets))
                slices = pack_slices(word_rows, [*starts, len(buckets)])
                block_ids = pa.repeat(block["block"], len(slices))
                yield pa.record_batch(
                    {"block": block_ids, "bucket": buckets[starts], "piece": slices}
                )

        projected = self.rows.select("block", "words", "counts", *extra_cols)
        return projected.mapInArrow(
            split_by_bucket, "block bigint, bucket bigint, piece binary"
        )

    def in_buckets(self, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column with the hash bucket of each ``word``."""
        n_buckets = self.n_buckets

        @arrow_udf("bigint")
        def assign_bucket(words: pa.Array) -> pa.Array:
            return pa.array(_assign_buckets(_hash_words(words), n_buckets))

        return df.withColumn("bucket", assign_bucket("word"))

    def word_counts(self) -> DataFrame:
        """Return each ``word`` with its total count ``n`` across all blocks."""
        slices = self.pieces(
            lambda block: decode_block_words(block).select(_WORD_COUNTS_SCHEMA.names)
        )
        return slices.groupBy("bucket").applyInArrow(
            _merge_word_counts, "word string, n bigint"
        )
