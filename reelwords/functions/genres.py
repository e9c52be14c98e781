"""Column expressions for a movie's pipe-delimited genres."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_remove,
    size,
    split,
    struct,
    transform,
)

from reelwords.functions.binding import let


def split_genres(genres: Column | str) -> Column:
    """Split ``genres`` into its non-empty values, preserving order and duplicates, without normalization."""
    return array_remove(split(genres, r"\|"), "")


def most_frequent_genre(genres: Column | str) -> Column:
    """Return a movie's most frequent genre, breaking ties by code-point order, or null if it has none."""

    def get_mode(genre_array: Column) -> Column:
        def build_sort_key(genre: Column) -> Column:
            return struct(
                size(array_remove(genre_array, genre)).alias("others"),
                genre.alias("genre"),
            )

        return array_min(transform(array_distinct(genre_array), build_sort_key))[
            "genre"
        ]

    return let(split_genres(genres), get_mode)
