"""Favourite genres and their correlations with occupations, updated from a stream of ratings.

In ``tables``, ``ratings`` is the stream, and the movies and users are static.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    inline,
    lit,
    negative,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from reelwords.codes import STUDY_GENRES, STUDY_OCCUPATIONS
from reelwords.functions.stats import phi_coefficient
from reelwords.operators.correlation import STUDY_COUNT_COLUMNS, compute_study_counts
from reelwords.operators.facts import RatingTables
from reelwords.operators.genres import genre_views
from reelwords.sources.keyed_table import KeyedTable
from reelwords.streaming.running import start_foreach_batch


def favourites_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of each user's favourite ``genre``, its ``n_views`` and its ``margin`` over the runner-up.

    Each row also stores the user's per-genre counts in ``views`` and their prior favourite in ``previous_genre``.
    """
    schema = """
        user_id bigint, genre string, n_views bigint, margin bigint, previous_genre string,
        views array<struct<genre: string, n_views: bigint>>
    """
    return KeyedTable(
        spark, f"{output}/favourites", schema, ["user_id"], found_by=["user_id"]
    )


def _update_favourites(
    favourites: KeyedTable, batch: RatingTables, change_id: str
) -> None:
    """Add a batch's view counts to the stored totals, and upsert the users whose counts changed."""
    new_views = genre_views(batch).withColumn("is_new", lit(True))
    existing = favourites.read(matching=batch.ratings)
    previous_views = existing.select(
        "user_id", col("genre").alias("previous_genre"), inline("views")
    )
    metadata_aggs = [F.max(name).alias(name) for name in ("is_new", "previous_genre")]
    views = (
        new_views.unionByName(previous_views, allowMissingColumns=True)
        .repartition("user_id")
        .groupBy("user_id", "genre")
        .agg(F.sum("n_views").alias("n_views"), *metadata_aggs)
    )
    ranked = sort_array(
        collect_list(
            struct(negative("n_views"), struct("genre", "n_views").alias("view"))
        )
    )
    users = (
        views.groupBy("user_id")
        .agg(ranked["view"].alias("views"), *metadata_aggs)
        .filter("is_new")
    )
    top = get("views", 0)
    runner_up = get("views", 1)
    updates = users.join(batch.users, "user_id", "left_semi").withColumns(
        {
            "genre": top["genre"],
            "n_views": top["n_views"],
            "margin": top["n_views"] - zeroifnull(runner_up["n_views"]),
        }
    )
    favourites.upsert(updates, change_id)


def start_favourites(
    tables: RatingTables, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``favourites_table``."""
    favourites = favourites_table(tables.ratings.sparkSession, output)

    def process_batch(ratings: DataFrame, change_id: str) -> None:
        _update_favourites(favourites, replace(tables, ratings=ratings), change_id)

    return start_foreach_batch(
        tables.ratings.select("user_id", "movie_id"), output, process_batch, interval
    )


def correlations_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of counts and correlation ``r`` for each studied occupation and favourite genre."""
    schema = "occupation int, genre string, n bigint, n_occupation bigint, n_genre bigint, n_both bigint, r double"
    return KeyedTable(spark, f"{output}/correlations", schema, ["occupation", "genre"])


def start_correlation_study(
    tables: RatingTables,
    output: str,
    interval: str | None = None,
    occupations: Sequence[int] = STUDY_OCCUPATIONS,
    genres: Sequence[str] = STUDY_GENRES,
) -> StreamingQuery:
    """Start a query that updates ``favourites_table`` and ``correlations_table``.

    Counts are maintained incrementally: each user updated by a batch is subtracted from the counts for
    their previous favourite and added to those for their new one.
    """
    spark = tables.ratings.sparkSession
    favourites = favourites_table(spark, output)
    correlations = correlations_table(spark, output)
    user_occupations = tables.having("occupation").users.select("user_id", "occupation")

    def process_batch(ratings: DataFrame, change_id: str) -> None:
        _update_favourites(favourites, replace(tables, ratings=ratings), change_id)
        deltas = (
            favourites.read_change(change_id)
            .join(user_occupations, "user_id")
            .selectExpr(
                "occupation",
                "stack(2, previous_genre, -1, genre, 1) AS (genre, weight)",
            )
            .dropna()
        )
        counts = (
            compute_study_counts(deltas, occupations, genres, "weight")
            .unionByName(correlations.read().drop("r"))
            .groupBy("occupation", "genre")
            .agg(*(F.sum(name).alias(name) for name in STUDY_COUNT_COLUMNS))
        )
        correlations.upsert(
            counts.withColumn("r", phi_coefficient(*STUDY_COUNT_COLUMNS)), change_id
        )

    return start_foreach_batch(
        tables.ratings.select("user_id", "movie_id"), output, process_batch, interval
    )
