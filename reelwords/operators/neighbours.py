"""Find similarly spelled words without an all-pairs comparison.

The operators take a vocabulary of ``word, freq``. Two words of equal length that differ in a few positions
become equal once those positions are masked, which turns the search into an equi-join.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    negative,
    row_number,
    sequence,
    struct,
    when,
)

from reelwords.functions.distance import hamming_distance
from reelwords.functions.spelling import EncodedWords
from reelwords.operators.components import MAX_TASK_EDGES, connected_components
from reelwords.scaling import ensure_parallelism, lookup_join, add_global_row_number
from reelwords.sources.folders import checkpoint, materialize

_N_POSITION_GROUPS = 8
_BLOCKING_KEY = ["rest", "length", "mask"]


def _mask_position_groups(words: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per word and ``mask`` of ``max_distance`` position groups, with the unmasked letters in ``rest``.

    Group i holds every eighth letter from position i, so a word has a few dozen blocking keys at any length.
    In a short word each group is one position, and keys that mask fewer groups are also generated. Long words
    that share a key match in most letters across their whole length, so a common prefix is not enough.
    """

    def build_group_sql(index: int) -> str:
        strided_letters_sql = f"regexp_replace(substr(word, {index + 1}), '(?s)(.).{{0,{_N_POSITION_GROUPS - 1}}}', '$1')"
        return f"if(length > {index + _N_POSITION_GROUPS}, {strided_letters_sql}, substr(word, {index + 1}, 1))"

    group_indexes = range(_N_POSITION_GROUPS)
    masks = [
        mask
        for mask in range(1, 1 << _N_POSITION_GROUPS)
        if mask.bit_count() <= max_distance
    ]
    return (
        words.withColumn("length", F.length("word"))
        .withColumn(
            "lanes", array([expr(build_group_sql(index)) for index in group_indexes])
        )
        .withColumn("mask", explode(lit(masks)))
        .filter(
            f"if(length > {_N_POSITION_GROUPS}, bit_count(mask) = {max_distance:d}, mask < shiftleft(1, length))"
        )
        .withColumn(
            "rest",
            concat(
                *(
                    expr(f"if(getbit(mask, {i}) = 0, lanes[{i}], '')")
                    for i in group_indexes
                )
            ),
        )
        .drop("lanes")
    )


def _mask_single_positions(vocabulary: DataFrame) -> DataFrame:
    """Return one row per word and ``position`` where it may have a neighbour, with the other letters in ``rest``.

    Words that match on both columns differ only in that letter, so a block is no larger than the alphabet.
    A position group is expanded only if another word differs in that group alone; keys for every position
    of every word would grow quadratically with word length.
    """
    block_size = count("*").over(Window.partitionBy(_BLOCKING_KEY))
    return (
        _mask_position_groups(vocabulary, 1)
        .withColumn("n_alike", block_size)
        .filter("n_alike > 1")
        .selectExpr(
            "word",
            "freq",
            f"explode(sequence(bit_count(mask - 1), length - 1, {_N_POSITION_GROUPS})) AS position",
        )
        .withColumn(
            "rest", expr("concat(left(word, position), substr(word, position + 2))")
        )
    )


def find_similar_word_pairs(vocabulary: DataFrame) -> DataFrame:
    """Return the pairs ``word_a < word_b`` that differ at exactly one ``position``, with their frequencies."""
    masked_words = _mask_single_positions(vocabulary)
    left, right = (
        masked_words.withColumnsRenamed(
            {"word": f"word_{side}", "freq": f"freq_{side}"}
        )
        for side in "ab"
    )
    # The optimizer's size estimate ignores the explode by position, so prevent a broadcast join.
    pairs = left.join(right.hint("merge"), ["position", "rest"]).filter(
        "word_a < word_b"
    )
    return pairs.select("word_a", "word_b", "position", "freq_a", "freq_b")


def find_word_families(
    vocabulary: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Group words connected by one-letter substitutions, labelling each ``family`` with the word that sorts first."""
    vocabulary = materialize(vocabulary)
    # Linking each word in a block to the block's first word gives the same components as linking all pairs.
    first_word = F.min("word").over(Window.partitionBy("rest", "position"))
    edges = _mask_single_positions(vocabulary).select(
        F.length("word").alias("part"), first_word.alias("a"), col("word").alias("b")
    )
    components = connected_components(
        edges.filter("a != b"), max_task_edges
    ).withColumnRenamed("node", "word")

    members = materialize(
        vocabulary.join(components, "word", "left").withColumn(
            "component", coalesce("component", "word")
        )
    )
    families = members.groupBy("component").agg(
        F.min("word").alias("family"),
        count("*").alias("n_words"),
        F.sum("freq").alias("n_occurrences"),
    )
    return lookup_join(members, families, "component").select(
        "word", "family", "n_words", "n_occurrences"
    )


def find_nearest_known_words(
    words: DataFrame, vocabulary: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match each distinct ``word`` to the ``nearest`` word of the same length in ``vocabulary``.

    Ties in ``distance`` are broken by higher frequency, then by code-point order. Both columns are null
    if every vocabulary word differs in more than ``max_distance`` positions. The result is exact.
    """
    if not 1 <= max_distance <= _N_POSITION_GROUPS // 2:
        raise ValueError(f"max_distance must be from 1 to {_N_POSITION_GROUPS // 2}")
    vocabulary = materialize(vocabulary)
    with_freq = materialize(words.select("word").join(vocabulary, "word", "left"))
    exact_matches = with_freq.filter("freq IS NOT NULL").selectExpr(
        "word", "word AS nearest", "0 AS distance"
    )
    query_keys = _mask_position_groups(
        ensure_parallelism(with_freq.filter("freq IS NULL").select("word")),
        max_distance,
    )

    # For short words, only the most frequent per key is needed; a closer match shares a key with fewer masked positions.
    freq_rank = row_number().over(
        Window.partitionBy(_BLOCKING_KEY).orderBy(desc("freq"), "word")
    )
    vocabulary_keys = (
        _mask_position_groups(ensure_parallelism(vocabulary), max_distance)
        .withColumn("place", freq_rank)
        .filter((col("place") == 1) | (col("length") > _N_POSITION_GROUPS))
        .withColumnRenamed("word", "nearest")
    )
    candidates = query_keys.join(vocabulary_keys.hint("merge"), _BLOCKING_KEY, "left")
    candidates = candidates.withColumn("distance", hamming_distance("word", "nearest"))
    sort_key = when(
        col("distance") <= max_distance, struct("distance", negative("freq"), "nearest")
    )
    best_matches = candidates.groupBy("word").agg(F.min(sort_key).alias("best"))
    return best_matches.select("word", "best.nearest", "best.distance").unionByName(
        exact_matches
    )


def _generate_permuted_keys(
    batches: Iterator[pa.RecordBatch], n_orders: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield a sort key per word and random permutation: permutation number, length, permuted letters."""
    for batch in batches:
        words = batch["word"]
        for row_indexes, letters in EncodedWords(words.to_pylist()).by_length():
            length = letters.shape[1]
            permutations = (
                np.random.default_rng([seed, length])
                .random((n_orders, length))
                .argsort(axis=1)
            )
            keys = np.empty((len(row_indexes), n_orders, length + 2), dtype="<i4")
            # A two-character prefix separates the permutations and nearly all word lengths.
            keys[:, :, 0] = np.arange(1, n_orders + 1)
            keys[:, :, 1] = length % 127 + 1
            keys[:, :, 2:] = letters[:, permutations]
            key_strings = keys.view(f"<U{length + 2}").ravel()
            yield pa.record_batch(
                {
                    "key": pa.array(key_strings, pa.string()),
                    "word": words.take(row_indexes.repeat(n_orders)),
                }
            )


def _find_nearest_in_window(chunk: pa.Table, reach: int) -> pa.Table:
    """Match each word to the nearest other word of the same length within ``reach`` rows on either side."""
    words = chunk.sort_by("place")["word"].combine_chunks()
    # Encode candidates as distance * len(words) + lexicographic rank, so the minimum is by distance, then word.
    sort_indexes = pc.sort_indices(words).to_numpy().astype(np.int64)
    word_ranks = np.argsort(sort_indexes)
    no_match = np.iinfo(np.int64).max
    best_scores = np.full(len(words), no_match)
    for row_indexes, letters in EncodedWords(words.to_pylist()).by_length():
        for offset in range(1, reach + 1):
            pair_distances = (letters[offset:] != letters[:-offset]).sum(axis=1)
            is_candidate = (pair_distances > 0) & (
                row_indexes[offset:] - row_indexes[:-offset] <= reach
            )
            for src, dst in (
                (row_indexes[offset:], row_indexes[:-offset]),
                (row_indexes[:-offset], row_indexes[offset:]),
            ):
                best_scores[src] = np.minimum(
                    best_scores[src],
                    np.where(
                        is_candidate,
                        pair_distances * len(words) + word_ranks[dst],
                        no_match,
                    ),
                )
    distances, neighbour_ranks = np.divmod(best_scores, len(words))
    neighbours = words.take(
        pa.array(sort_indexes[neighbour_ranks], mask=best_scores == no_match)
    )
    distances = pa.array(distances.astype(np.int32), mask=best_scores == no_match)
    return pa.table({"word": words, "neighbour": neighbours, "distance": distances})


def find_approx_nearest_words(
    vocabulary: DataFrame,
    n_orders: int | None = None,
    reach: int = 16,
    seed: int = 1,
    stretch_rows: int = 20_000,
) -> DataFrame:
    """Find each word's approximate nearest neighbour of the same length, with their exact ``distance``.

    The words are sorted ``n_orders`` times, each time under a random permutation of their positions,
    and compared with those within ``reach`` rows (Charikar, "Similarity estimation techniques from
    rounding algorithms", 2002). A close pair sorts together unless a difference comes early in every
    permutation. By default ``n_orders`` grows slowly with the vocabulary size, to keep such misses rare.
    The sort is range-partitioned, so words that share most of their letters do not cause skew. Tasks process
    chunks of ``stretch_rows`` rows that overlap by ``reach``, so the result does not depend on chunk boundaries.
    """
    words = checkpoint(ensure_parallelism(vocabulary.select("word")))
    n_orders = n_orders or max(8, math.ceil(1.5 * words.count() ** 0.2))
    keyed_words = words.mapInArrow(
        lambda batches: _generate_permuted_keys(batches, n_orders, seed),
        "key string, word string",
    )
    numbered_words = add_global_row_number(
        keyed_words, ["key", "word"], "place", growth=2 * n_orders
    )
    first_chunk, last_chunk = (
        expr(f"(place + {offset}) div {stretch_rows}") for offset in (0, reach)
    )
    chunks = numbered_words.select(
        "word", "place", explode(sequence(first_chunk, last_chunk)).alias("stretch")
    ).groupBy("stretch")
    candidates = chunks.applyInArrow(
        lambda chunk: _find_nearest_in_window(chunk, reach),
        "word string, neighbour string, distance int",
    )
    best_match = F.min(when(isnotnull("distance"), struct("distance", "neighbour")))
    return (
        candidates.groupBy("word")
        .agg(best_match.alias("best"))
        .select("word", "best.neighbour", "best.distance")
    )
