"""Distance operators for tables of word pairs. The distances are defined in ``functions.distance``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, greatest, least, length

from reelwords.functions.distance import (
    Distance,
    aggregate_offset_distances,
    hamming_distance,
    offset_distances,
    word_distance,
)


def add_hamming_distance(
    pairs: DataFrame, left_col: str = "word_a", right_col: str = "word_b"
) -> DataFrame:
    """Add ``distance``, the number of differing positions; null unless the words have equal length."""
    return pairs.withColumn("distance", hamming_distance(left_col, right_col))


def add_word_distance(
    pairs: DataFrame,
    left_col: str = "word_a",
    right_col: str = "word_b",
    method: Distance | str = Distance.MEAN,
) -> DataFrame:
    """Add the ``distance`` between words of any length; null if either word is null or empty."""
    return pairs.withColumn("distance", word_distance(left_col, right_col, method))


def compute_distance_length_bias(
    pairs: DataFrame, left_col: str = "word_a", right_col: str = "word_b"
) -> DataFrame:
    """Compute the average ``MEAN`` and ``BEST_PADDED`` distance for each combination of word lengths.

    This quantifies the mean distance's bias towards short words: it never exceeds the shorter word's length.
    """
    lengths = (length(left_col), length(right_col))
    with_offsets = pairs.filter((col(left_col) != "") & (col(right_col) != "")).select(
        least(*lengths).alias("short_len"),
        greatest(*lengths).alias("long_len"),
        offset_distances(left_col, right_col).alias("offsets"),
    )
    return with_offsets.groupBy("short_len", "long_len").agg(
        count("*").alias("n_pairs"),
        avg(aggregate_offset_distances(col("offsets"), Distance.MEAN)).alias(
            "avg_mean"
        ),
        avg(aggregate_offset_distances(col("offsets"), Distance.BEST_PADDED)).alias(
            "avg_best_padded"
        ),
    )
