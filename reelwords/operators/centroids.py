"""Centroid computation for word clusters.

Both methods take the output of ``assign_clusters`` for a vocabulary. For each non-empty cluster they return
``n_words``, ``n_occurrences``, a frequency-weighted ``distance_sum`` and a ``centroid`` whose length is the
frequency-weighted mean word length, rounded up. Cluster sizes tend to be heavily skewed, so neither method
collects all of a cluster's words in one place.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelwords.functions.stats import best
from reelwords.scaling import SEGMENT_COLUMN, assign_range_segments
from reelwords.sources.folders import checkpoint

LETTER_KEYS = ("cluster_id", "position", "letter")
TOTAL_COLUMNS = ("n_words", "n_occurrences", "distance_sum")

_CLUSTER_COLUMNS = ("cluster_id", "center")


class Centroid(str, Enum):
    """The method used to compute a cluster's centroid from its words."""

    MODE = "mode"
    """The most frequent letter at each position, with ties broken by the smallest letter."""

    STRIDE = "stride"
    """Every n-th letter of the n occurrences, concatenated in code-point order."""


def _total_aggregates() -> list[Column]:
    exprs = ("count(*)", "sum(freq)", "sum(freq * distance)")
    return [F.expr(f"{expr} AS {name}") for name, expr in zip(TOTAL_COLUMNS, exprs)]


def _rollup_aggregates() -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in TOTAL_COLUMNS]


def letter_counts(
    assignments: DataFrame, cluster_cols: Sequence[str] = ("cluster_id",)
) -> DataFrame:
    """Aggregate ``TOTAL_COLUMNS`` by ``cluster_cols``, ``position`` and ``letter``.

    These counts are sufficient to compute mode centroids and are additive across batches.
    """
    letters = assignments.selectExpr(
        "*", "posexplode(split(word, '')) AS (position, letter)"
    )
    return letters.groupBy(*cluster_cols, "position", "letter").agg(
        *_total_aggregates()
    )


def merge_letter_counts(counts: DataFrame, other_counts: DataFrame) -> DataFrame:
    """Sum the ``letter_counts`` of two batches of words."""
    return (
        counts.unionByName(other_counts)
        .groupBy(*LETTER_KEYS)
        .agg(*_rollup_aggregates())
    )


def centroids_from_counts(
    counts: DataFrame, cluster_cols: Sequence[str] = ("cluster_id",)
) -> DataFrame:
    """Compute mode centroids from ``letter_counts``, which has at most one row per cluster, position and letter."""
    positions = (
        counts.repartition(*cluster_cols)
        .groupBy(*cluster_cols, "position")
        .agg(best("letter", "n_occurrences").alias("letter"), *_rollup_aggregates())
    )
    # The first position counts every occurrence and the sum counts every letter, so sum / max is the mean length.
    length = "int((sum(n_occurrences) - 1) div max(n_occurrences) + 1)"
    return positions.groupBy(*cluster_cols).agg(
        *(F.expr(f"min_by({name}, position) AS {name}") for name in TOTAL_COLUMNS),
        F.expr(
            f"left(listagg(letter) WITHIN GROUP (ORDER BY position), {length}) AS centroid"
        ),
    )


def compute_stride_centroids(assignments: DataFrame) -> DataFrame:
    """Compute stride centroids from each word's offset in the concatenated string, without building that string.

    Offsets are running totals computed per vocabulary segment. Iterative callers can pass cached words
    that are already segmented by ``word`` with ``assign_range_segments``.
    """
    if SEGMENT_COLUMN not in assignments.columns:
        assignments = assign_range_segments(checkpoint(assignments), ["word"])
    words = assignments.withColumn("span", F.expr("freq * length(word)"))

    cluster_window = Window.partitionBy("cluster_id")
    segments = (
        words.groupBy("cluster_id", SEGMENT_COLUMN)
        .agg(F.sum("span").alias("span"), *_total_aggregates())
        .select(
            "cluster_id",
            SEGMENT_COLUMN,
            (
                F.sum("span").over(cluster_window.orderBy(SEGMENT_COLUMN)) - col("span")
            ).alias("segment_start"),
            *(F.sum(name).over(cluster_window).alias(name) for name in TOTAL_COLUMNS),
        )
    )
    end_offset = F.sum("span").over(
        Window.partitionBy("cluster_id", SEGMENT_COLUMN).orderBy("word")
    )
    # A hit is an offset within the word's span whose offset in the full concatenation is a multiple of n_occurrences.
    stride_letters_sql = """
        array_join(transform(sequence(first_hit, span - 1, n_occurrences),
                             hit -> substr(word, int(hit % length(word)) + 1, 1)), '')
    """
    return (
        words.withColumn("word_end", end_offset)
        .join(segments, ["cluster_id", SEGMENT_COLUMN])
        .withColumn(
            "first_hit",
            F.expr("pmod(-(segment_start + word_end - span), n_occurrences)"),
        )
        .filter("first_hit < span")
        .withColumn("letters", F.expr(stride_letters_sql))
        .groupBy(*_CLUSTER_COLUMNS, *TOTAL_COLUMNS)
        .agg(F.expr("listagg(letters) WITHIN GROUP (ORDER BY word) AS centroid"))
    )


def compute_centroids(
    assignments: DataFrame, method: Centroid | str = Centroid.MODE
) -> DataFrame:
    """Return the ``center``, ``TOTAL_COLUMNS`` and ``centroid`` of each non-empty cluster."""
    if Centroid(method) is Centroid.STRIDE:
        return compute_stride_centroids(assignments)
    return centroids_from_counts(
        letter_counts(assignments, _CLUSTER_COLUMNS), _CLUSTER_COLUMNS
    )
