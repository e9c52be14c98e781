"""Readers for the ``::``-delimited rating, movie and user files.

Fields are never quoted, escaped or trimmed. A line is valid if its field count matches the layout
and every integer field is an optionally signed sequence of digits that fits its type.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    decode,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    replace,
    size,
    split,
    timestamp_seconds,
    when,
)

from reelwords.concurrency import run_in_parallel
from reelwords.functions.genres import split_genres
from reelwords.sources.datasets import save_dataset
from reelwords.sources.folders import entries, materialize

SEPARATOR = "::"
FIELD_COUNT = "field_count"
NOT_INTEGER = "not_integer"
ERROR_COLUMNS = ("file_name", "path", "line", "reason")


@dataclass(frozen=True)
class FileLayout:
    """Schema of a delimited file: its ordered field names and their SQL types."""

    name: str
    fields: dict[str, str]


RATINGS_LAYOUT = FileLayout(
    "ratings",
    {"user_id": "bigint", "movie_id": "bigint", "rating": "int", "time": "string"},
)
MOVIES_LAYOUT = FileLayout(
    "movies", {"movie_id": "bigint", "title": "string", "genres": "string"}
)
USERS_LAYOUT = FileLayout(
    "users",
    {
        "user_id": "bigint",
        "gender": "string",
        "age": "int",
        "occupation": "int",
        "zip": "string",
    },
)


class MalformedLineError(ValueError):
    """Raised when a strict read encounters a line that does not match its layout."""


def _cast_field(raw_value: Column, sql_type: str) -> Column:
    if sql_type == "string":
        return raw_value
    # A cast alone would also accept whitespace-padded numbers.
    return when(raw_value.rlike(r"\A[+-]?[0-9]+\z"), raw_value.try_cast(sql_type))


def parse_lines(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse each ``line``, adding its typed fields and an error ``reason`` that is null for valid lines.

    Supports both batch and streaming DataFrames and does not shuffle.
    """
    # Split on a single character that no line contains, to avoid compiling a regex for every line.
    fields = split(replace("line", lit(SEPARATOR), lit("\n")), "\n")
    # The generator blocks predicate pushdown, so each line is split once rather than once per validated field.
    split_df = lines_df.select("*", explode(array(fields)).alias("_fields"))
    typed_df = split_df.withColumns(
        {
            name: _cast_field(get("_fields", index), sql_type)
            for index, (name, sql_type) in enumerate(layout.fields.items())
        }
    )
    cast_failures = [
        isnull(name) for name, sql_type in layout.fields.items() if sql_type != "string"
    ]
    has_wrong_field_count = size("_fields") != len(layout.fields)
    reason = when(has_wrong_field_count, FIELD_COUNT).when(
        reduce(operator.or_, cast_failures), NOT_INTEGER
    )
    return typed_df.withColumn("reason", reason).drop("_fields")


def decode_line(encoding: str) -> Column:
    """Decode ``value`` into a ``line`` column. This works because Spark's text source does not validate the bytes."""
    return (
        col("value")
        if encoding == "UTF-8"
        else decode(col("value").cast("binary"), encoding)
    ).alias("line")


def parse_text(
    text_df: DataFrame, layout: FileLayout, encoding: str = "UTF-8"
) -> DataFrame:
    """Apply ``parse_lines`` to the output of Spark's text source. The ``ERROR_COLUMNS`` are null for valid lines."""
    lines_df = text_df.select(
        lit(layout.name).alias("file_name"),
        col("_metadata.file_path").alias("path"),
        decode_line(encoding),
    )
    is_malformed = isnotnull("reason")
    return parse_lines(lines_df, layout).withColumns(
        {name: when(is_malformed, col(name)) for name in ERROR_COLUMNS}
    )


def read_delimited(
    spark: SparkSession,
    files: Sequence[tuple[str, FileLayout]],
    quarantine: str | None = None,
    strict: bool = False,
    encoding: str = "UTF-8",
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> list[DataFrame]:
    """Read each ``(path, layout)`` pair into a DataFrame of its valid records.

    The text is parsed once and stored by ``materialize_fn``, so later passes read only the columns they need.

    Malformed lines are never dropped silently. They are saved as ``file_name, path, line, reason`` in the
    ``quarantine`` directory, where each read adds a partition with the next ``attempt`` number. If
    ``strict`` is set or no quarantine directory is given, they raise ``MalformedLineError``. Older files
    may need ``encoding`` set to ISO-8859-1.
    """
    parsed_dfs = run_in_parallel(
        spark,
        materialize_fn,
        (parse_text(spark.read.text(path), layout, encoding) for path, layout in files),
    )
    malformed_df = reduce(
        DataFrame.union, (df.select(*ERROR_COLUMNS) for df in parsed_dfs)
    ).filter("reason IS NOT NULL")
    if quarantine is not None:
        malformed_df = save_dataset(
            malformed_df, f"{quarantine}/attempt={len(entries(spark, quarantine)) + 1}"
        )
    if (strict or quarantine is None) and (first_error := malformed_df.first()):
        raise MalformedLineError(
            f"{first_error.reason} in {first_error.path}: {first_error.line!r}"
        )
    return [df.filter("reason IS NULL").drop(*ERROR_COLUMNS) for df in parsed_dfs]


def rated_at(epoch_seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp, or null unless the input is one to ten digits."""
    return when(
        epoch_seconds.rlike(r"\A[0-9]{1,10}\z"),
        timestamp_seconds(epoch_seconds.try_cast("bigint")),
    )


def read_ratings(
    spark: SparkSession, path: str, quarantine: str | None = None, **options
) -> DataFrame:
    """Read a ratings file as ``user_id, movie_id, rating, rated_at``.

    See ``read_delimited`` for ``quarantine`` and the ``strict`` and ``encoding`` options.
    """
    (ratings_df,) = read_delimited(
        spark, [(path, RATINGS_LAYOUT)], quarantine, **options
    )
    return ratings_df.withColumn("rated_at", rated_at(col("time"))).drop("time")


def read_movies(
    spark: SparkSession, path: str, quarantine: str | None = None, **options
) -> DataFrame:
    """Read a movies file as ``movie_id, title`` and a ``genres`` array. See ``read_ratings`` for options."""
    (movies_df,) = read_delimited(spark, [(path, MOVIES_LAYOUT)], quarantine, **options)
    return movies_df.withColumn("genres", split_genres("genres"))


def read_users(
    spark: SparkSession, path: str, quarantine: str | None = None, **options
) -> DataFrame:
    """Read a users file as ``user_id, gender, age, occupation, zip``. See ``read_ratings`` for options."""
    (users_df,) = read_delimited(spark, [(path, USERS_LAYOUT)], quarantine, **options)
    return users_df
