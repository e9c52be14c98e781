"""Hamming distances between two word columns.

Words are compared by code point, without normalization. When their lengths differ, the shorter word
slides along the longer one and the per-offset Hamming distances are aggregated by a ``Distance``.
"""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_size,
    length,
    lit,
    sequence,
    shiftright,
    size,
    transform,
    when,
)

from reelwords.functions.binding import let
from reelwords.functions.text import split_chars


class Distance(str, Enum):
    """Method for aggregating per-offset Hamming distances into a single distance."""

    MEAN = "mean"
    """Mean over all offsets. Short words have a low distance to every word."""

    HALVING = "halving"
    """Integer running average, ``acc = (acc + distance) // 2``, excluding the last offset."""

    BEST_PADDED = "best_padded"
    """Minimum over all offsets, plus the difference in word length."""


def offset_distances(a: Column | str, b: Column | str) -> Column:
    """Return the Hamming distance at each offset of the shorter word, or null if either word is null or empty."""

    def compute_sliding_distances(pair: Column) -> Column:
        shorter, longer = pair[0], pair[1]
        return transform(
            sequence(lit(0), size(longer) - size(shorter)),
            lambda offset: size(
                F.filter(shorter, lambda char, i: char != longer[i + offset])
            ),
        )

    a_chars, b_chars = split_chars(a), split_chars(b)
    is_ordered = length(a) <= length(b)
    ordered_pair = when(is_ordered, array(a_chars, b_chars)).otherwise(
        array(b_chars, a_chars)
    )
    return when(
        (length(a) > 0) & (length(b) > 0), let(ordered_pair, compute_sliding_distances)
    )


def aggregate_offset_distances(distances: Column, method: Distance | str) -> Column:
    """Aggregate the result of ``offset_distances`` to a double for ``MEAN``, or to an integer otherwise."""
    method = Distance(method)
    length_diff = array_size(distances) - 1
    if method is Distance.MEAN:
        return aggregate(distances, lit(0.0), lambda acc, x: acc + x) / (
            length_diff + 1
        )
    if method is Distance.BEST_PADDED:
        return array_min(distances) + length_diff
    running_avg = aggregate(
        F.slice(distances, 1, length_diff),
        lit(0),
        lambda acc, x: shiftright(acc + x, 1),
    )
    return when(length_diff == 0, distances[0]).otherwise(running_avg)


def word_distance(
    a: Column | str, b: Column | str, method: Distance | str = Distance.MEAN
) -> Column:
    """Return the distance between two words of any length, or null if either is null or empty."""
    return let(
        offset_distances(a, b),
        lambda distances: aggregate_offset_distances(distances, method),
    )


def hamming_distance(a: Column | str, b: Column | str) -> Column:
    """Return the number of differing positions, or null if the lengths differ or either word is null or empty."""
    return when(length(a) == length(b), offset_distances(a, b)[0])
