"""Score documents with a class-based bigram model (Brown et al., 1992).

A token's probability is P(class | previous token's class) * P(token | class). Both factors use additive
smoothing of 0.5, with one unknown word in each class.

Documents are tokenized once for fitting and once for scoring; see ``token_blocks``. The vocabulary stays a
DataFrame at any size, and each block looks up its distinct words in it. Only a small vocabulary is broadcast.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, log10

from reelwords.llm.arrays import sizes_to_offsets
from reelwords.llm.exchange import ExchangeConfig, cluster_words
from reelwords.llm.frames import text_or_empty
from reelwords.llm.packed_rows import pack_slices, unpack_slices
from reelwords.llm.token_blocks import (
    TokenBlock,
    TokenBlocks,
    decode_block_tokens,
    decode_block_words,
    iter_blocks,
    assign_word_pools,
)
from reelwords.llm.tokens import (
    END_TOKEN,
    hash_suffixes,
    is_broadcastable_word,
    lookup_indices,
)
from reelwords.sources.folders import LARGE_ROW_WRITE_OPTIONS, ScratchSpace, materialize

MAX_BROADCAST_WORDS = 250_000

_SMOOTHING = 0.5
_DOC_TOTALS_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_steps double"
_LOOKUP_KEY_SCHEMA = pa.schema({"word": pa.string()})
_LOOKUP_RESULT_SCHEMA = pa.schema({"n": pa.int64(), "word_class": pa.uint8()})


@dataclass(frozen=True)
class ClassBigramModel:
    """A fitted model. ``vocabulary`` has every training ``word`` with its count ``n`` and its ``word_class``."""

    vocabulary: DataFrame
    ending_classes: np.ndarray
    words_per_class: np.ndarray
    transition_counts: np.ndarray

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.transition_counts.sum())

    def step_scores(self) -> np.ndarray:
        """Return log10(transition probability / smoothed token count of the target class) for each transition."""
        smoothed = self.transition_counts + _SMOOTHING
        class_totals = self.transition_counts.sum(axis=0) + _SMOOTHING * (
            self.words_per_class + 1
        )
        # END_TOKEN is the only member of its class.
        class_totals[0] = self.transition_counts[:, 0].sum() + _SMOOTHING
        return np.log10(smoothed / smoothed.sum(axis=1, keepdims=True) / class_totals)


def _lookup_words(
    words: pa.Array,
    vocabulary: pa.Table,
    suffix_classes: np.ndarray,
    lookup_schema: pa.Schema,
) -> pa.RecordBatch:
    """Look up the requested ``_LOOKUP_RESULT_SCHEMA`` fields. Out-of-vocabulary words get their pool's class."""
    indices = lookup_indices(words, vocabulary["word"].combine_chunks())
    columns = {
        name: np.append(vocabulary[name].to_numpy(), 0)[indices]
        for name in lookup_schema.names
    }
    columns["word_class"][indices < 0] = np.append(suffix_classes, 0)[
        assign_word_pools(words.filter(indices < 0))
    ]
    return pa.record_batch(columns, schema=lookup_schema)


def _map_blocks_with_vocabulary(
    blocks: TokenBlocks,
    map_fn: Callable[[TokenBlock, pa.RecordBatch], dict],
    schema: str,
    vocabulary: DataFrame,
    suffix_classes: np.ndarray,
    broadcast_words: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Apply ``map_fn`` to each block and the ``vocabulary`` lookup results for its words."""
    lookup_schema = pa.schema(
        field for field in _LOOKUP_RESULT_SCHEMA if field.name in vocabulary.columns
    )
    if (
        vocabulary.count() <= broadcast_words
        and vocabulary.filter(~is_broadcastable_word()).isEmpty()
    ):
        local_vocabulary = vocabulary.toArrow().combine_chunks()

        def map_with_local_vocabulary(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_blocks(batches):
                yield pa.record_batch(
                    map_fn(
                        block,
                        _lookup_words(
                            decode_block_words(block)["word"],
                            local_vocabulary,
                            suffix_classes,
                            lookup_schema,
                        ),
                    )
                )

        return blocks.rows.mapInArrow(map_with_local_vocabulary, schema)

    def lookup_bucket(requests: pa.Table, bucket_vocabulary: pa.Table) -> pa.Table:
        words, offsets = unpack_slices(requests["piece"], _LOOKUP_KEY_SCHEMA)
        packed_results = pack_slices(
            _lookup_words(
                words["word"], bucket_vocabulary, suffix_classes, lookup_schema
            ),
            offsets,
        )
        return requests.select(["block", "bucket"]).append_column(
            "answers", pa.array(packed_results, pa.binary())
        )

    def map_with_lookup_results(block: pa.Table, result_slices: pa.Table) -> pa.Table:
        lookup_results, _ = unpack_slices(
            result_slices.sort_by("bucket")["answers"], lookup_schema
        )
        return pa.table(map_fn(next(iter_blocks(block.to_batches())), lookup_results))

    requests_df = blocks.pieces(
        lambda block: decode_block_words(block).select(_LOOKUP_KEY_SCHEMA.names)
    )
    by_bucket = requests_df.groupBy("bucket").cogroup(
        blocks.in_buckets(vocabulary).groupBy("bucket")
    )
    results_df = scratch.store(
        by_bucket.applyInArrow(
            lookup_bucket, "block bigint, bucket bigint, answers binary"
        ),
        LARGE_ROW_WRITE_OPTIONS,
    )
    by_block = (
        blocks.rows.drop("words").groupBy("block").cogroup(results_df.groupBy("block"))
    )
    return by_block.applyInArrow(map_with_lookup_results, schema)


def _transition_indices(classes: np.ndarray, n_classes: int) -> np.ndarray:
    """Return the flat matrix index of the transition into each token. ``classes`` must cover whole documents."""
    return np.roll(classes, 1).astype(np.uint16) * np.uint16(n_classes) + classes


def _count_transitions(
    block: TokenBlock, answers: pa.RecordBatch, n_classes: int
) -> dict:
    """Count a block's class transitions for each ``cell`` of the transition matrix."""
    counts = np.bincount(
        _transition_indices(
            answers["word_class"].to_numpy().take(decode_block_tokens(block)), n_classes
        )
    )
    return {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}


def _sum_document_scores(
    block: TokenBlock, answers: pa.RecordBatch, step_scores: np.ndarray
) -> dict:
    """Aggregate the tokens of each document in a block into the ``_DOC_TOTALS_SCHEMA`` columns."""
    tokens = decode_block_tokens(block)
    doc_lengths = block["sizes"].values.to_numpy()
    doc_offsets = sizes_to_offsets(doc_lengths)[:-1]
    counts = answers["n"].to_numpy()
    transition_indices = _transition_indices(
        answers["word_class"].to_numpy().take(tokens), len(step_scores)
    )
    return {
        "doc_id": block["doc_ids"].values,
        "n_tokens": doc_lengths.astype(np.int64),
        "n_known": np.add.reduceat(
            (counts > 0).take(tokens), doc_offsets, dtype=np.int64
        ),
        "log_counts": np.add.reduceat(
            np.log10(counts + _SMOOTHING).take(tokens), doc_offsets
        ),
        "log_steps": np.add.reduceat(step_scores.take(transition_indices), doc_offsets),
    }


def fit_class_model(
    docs: DataFrame,
    config: ExchangeConfig = ExchangeConfig(),
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> ClassBigramModel:
    """Fit the model by counting all tokens, clustering the words and counting transitions between classes.

    Duplicate rows are each counted, and null text contributes only an end token. With empty input, all words
    are unknown. ``broadcast_words`` caps the vocabulary size sent to every task; it does not affect the model.
    """
    texts = docs.select(
        lit(0).cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    is_rare = (col("n") < config.min_count) & (col("word") != END_TOKEN)
    with ScratchSpace() as scratch:
        blocks = TokenBlocks.store(texts, scratch)
        counts = scratch.store(blocks.word_counts())
        clustered_df, suffix_classes = cluster_words(blocks, counts, config)
        clustered_df = scratch.store(counts.filter(~is_rare).join(clustered_df, "word"))

        @arrow_udf("int")
        def get_suffix_class(words: pa.Array) -> pa.Array:
            return pa.array(suffix_classes[hash_suffixes(words)], pa.int32())

        rare_df = counts.filter(is_rare)
        vocabulary = materialize(
            clustered_df.unionByName(
                rare_df.withColumn("word_class", get_suffix_class("word"))
            )
        )
        count_transitions = partial(_count_transitions, n_classes=config.n_classes)
        word_classes = clustered_df.drop("n")
        block_transitions = _map_blocks_with_vocabulary(
            blocks,
            count_transitions,
            "cell bigint, n bigint",
            word_classes,
            suffix_classes,
            broadcast_words,
            scratch,
        )
        transitions = np.zeros((config.n_classes, config.n_classes), np.int64)
        # Materializing the aggregate releases its upstream shuffle files.
        for cell, n in scratch.store(
            block_transitions.groupBy("cell").agg(F.sum("n").alias("n"))
        ).collect():
            transitions.flat[cell] = n
    class_sizes = dict(vocabulary.groupBy("word_class").count().collect())
    words_per_class = np.array(
        [class_sizes.get(class_id, 0) for class_id in range(config.n_classes)]
    )
    return ClassBigramModel(vocabulary, suffix_classes, words_per_class, transitions)


def score_documents(
    docs: DataFrame, model: ClassBigramModel, broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Score each row of ``docs``, preserving null and duplicate ``doc_id`` values; other columns are dropped.

    ``n_tokens`` counts the words plus the end token, so it is 1 for null or empty text. ``n_known`` counts those
    seen among the model's ``train_tokens``. ``score`` is the document's log10 probability, from which
    ``perplexity`` is derived. ``base_score`` is the score under a unigram baseline with the same smoothing.
    """
    sum_scores = partial(_sum_document_scores, step_scores=model.step_scores())
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    with ScratchSpace() as scratch:
        blocks = TokenBlocks.store(texts, scratch)
        doc_totals = _map_blocks_with_vocabulary(
            blocks,
            sum_scores,
            _DOC_TOTALS_SCHEMA,
            model.vocabulary,
            model.ending_classes,
            broadcast_words,
            scratch,
        )
        doc_totals = materialize(doc_totals)
    smoothed_total = model.n_tokens + _SMOOTHING * (
        int(model.words_per_class.sum()) + 1
    )
    scored_df = doc_totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log10(lit(smoothed_total))).alias(
            "base_score"
        ),
        (col("log_counts") + col("log_steps")).alias("score"),
    )
    return scored_df.withColumn(
        "perplexity", F.pow(lit(10.0), -col("score") / col("n_tokens"))
    )
