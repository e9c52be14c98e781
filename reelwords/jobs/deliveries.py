"""Incrementally update stored tables from batches of ratings, without reprocessing history.

Each batch has an id. A batch whose id is already committed to a table is skipped, so an interrupted job
can safely be rerun.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, trunc, when

from reelwords.functions.stats import content_digest
from reelwords.operators.facts import RatingTables
from reelwords.operators.profiles import PART_SIZE, build_profile_upserts
from reelwords.scaling import first_per_group
from reelwords.sources.keyed_table import KeyedTable
from reelwords.sources.tables import SCHEMAS

_RATING_KEY = ["user_id", "movie_id"]
# Columns that determine the latest rating, in priority order. A null timestamp sorts as the oldest.
_RECENCY_COLUMNS = ("rated_at", "delivered_on", "rating")

_PROFILE_SCHEMA = """
    user_id bigint, gender string, age int, occupation int, part int, n_entries bigint, n_new bigint,
    ratings array<struct<title: string, rating: int, genres: string>>
"""


def get_latest_ratings_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that holds the latest rating for each (user, movie) pair."""
    return KeyedTable(
        spark, path, SCHEMAS["ratings"], _RATING_KEY, recency=_RECENCY_COLUMNS
    )


def upsert_latest_ratings(
    table: KeyedTable, batch_df: DataFrame, batch_id: str
) -> None:
    """Upsert a batch's latest rating for each (user, movie) pair.

    Null ratings are ignored, and a late-arriving row never replaces a more recent one. The table is
    merge-on-read, so an upsert only appends the deduplicated batch and reads no existing data.
    """
    rated_df = batch_df.filter(isnotnull("rating"))
    table.upsert(
        first_per_group(
            rated_df, _RATING_KEY, [desc(name) for name in _RECENCY_COLUMNS]
        ),
        batch_id,
    )


def load_ratings_by_month(
    table: KeyedTable, ratings: DataFrame, monthly_from: datetime.date
) -> None:
    """Backfill all ratings delivered before ``monthly_from``, then upsert each later calendar month in order.

    A batch id consists of the batch's last delivery date and a content hash, so a rerun skips unchanged
    batches and reprocesses any month with new or corrected rows.
    """
    delivery_date = col("delivered_on")
    period = when(delivery_date >= monthly_from, trunc(delivery_date, "month"))
    batches = ratings.groupBy(period.alias("period")).agg(
        F.min(delivery_date),
        F.max(delivery_date),
        content_digest(*_RATING_KEY, *_RECENCY_COLUMNS),
    )
    for start_date, end_date, digest in sorted(batches.drop("period").collect()):
        upsert_latest_ratings(
            table,
            ratings.filter(delivery_date.between(start_date, end_date)),
            f"to-{end_date}-{digest}",
        )


def get_profile_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of nested user profiles; see ``operators.profiles``."""
    return KeyedTable(
        spark, path, _PROFILE_SCHEMA, ["user_id", "part"], found_by=["user_id"]
    )


def refresh_profiles(
    table: KeyedTable, batch: RatingTables, batch_id: str, part_size: int = PART_SIZE
) -> None:
    """Merge a batch's facts into the profiles, reading only its users' buckets and writing only their rows."""
    if not table.has_change(batch_id):
        existing_df = table.read(matching=batch.ratings, exact=False)
        table.upsert(
            build_profile_upserts(existing_df, batch, part_size),
            batch_id,
            shuffle=False,
        )
