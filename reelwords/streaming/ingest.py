"""Streaming ingestion of rating files into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from reelwords.sources.delimited import RATINGS_LAYOUT, parse_text, rated_at
from reelwords.streaming.running import read_appended_rows, start_append_sink

_SCHEMA = """
    user_id bigint, movie_id bigint, rating int, rated_at timestamp,
    path string, line string, reason string, status string
"""
_ACCEPTED = "accepted"
_QUARANTINED = "quarantined"


def start_ingest(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Parse a stream of rating lines, appending valid records to a table and quarantining invalid ones.

    Both outputs are partitions of one sink, so each line is read once and a batch commits to both atomically.
    """
    status = when(isnull("reason"), _ACCEPTED).otherwise(_QUARANTINED)
    parsed = (
        parse_text(lines, RATINGS_LAYOUT)
        .withColumns({"rated_at": rated_at(col("time")), "status": status})
        .drop("time")
    )
    return start_append_sink(parsed, output, interval, partition_by=("status",))


def read_ingested_ratings(spark: SparkSession, output: str) -> DataFrame:
    """Read the valid ratings ingested so far: ``user_id, movie_id, rating, rated_at``."""
    accepted = read_appended_rows(spark, output, _SCHEMA).filter(
        col("status") == _ACCEPTED
    )
    return accepted.select("user_id", "movie_id", "rating", "rated_at")


def read_quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the invalid lines quarantined so far: ``path, line, reason``."""
    return (
        read_appended_rows(spark, output, _SCHEMA)
        .filter(col("status") == _QUARANTINED)
        .select("path", "line", "reason")
    )
