"""Genre viewing statistics. Every rating counts as a view, regardless of its value."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, try_divide

from reelwords.functions.genres import split_genres
from reelwords.functions.stats import best
from reelwords.operators.facts import RatingTables, build_rating_facts
from reelwords.scaling import lookup_join
from reelwords.sources.folders import materialize


def split_movie_genres(movies: DataFrame) -> DataFrame:
    """Return each ``movie_id`` with its ``genres`` array, so that strings are split per movie, not per rating.

    The arrays are exploded only after a join, which preserves the table's size estimate for broadcasting.
    """
    return movies.select("movie_id", split_genres("genres").alias("genres"))


def explode_user_genres(tables: RatingTables) -> DataFrame:
    """Return one ``user_id, movie_id, genre`` row per fact and element of its ``genres``."""
    facts = build_rating_facts(
        replace(tables, movies=split_movie_genres(tables.movies)),
        "user_id",
        "movie_id",
        "genres",
    )
    return facts.select("user_id", "movie_id", explode("genres").alias("genre"))


def genre_views(tables: RatingTables) -> DataFrame:
    """Count ``n_views`` per user id and genre, including ids missing from the users table."""
    movie_genres = tables.counted(split_movie_genres(tables.movies))
    views = lookup_join(
        tables.ratings.select("user_id", "movie_id"),
        movie_genres,
        "movie_id",
        skew_of=tables.ratings,
    )
    exploded_views = views.withColumn("genre", explode("genres"))
    return exploded_views.groupBy("user_id", "genre").agg(
        F.sum("copies").alias("n_views")
    )


def get_most_viewed_genre(views: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's top ``genre``, its ``n_views`` and ``n_genres``, given ``n_views`` per group and genre.

    Ties are broken by genre in code-point order.
    """
    return views.groupBy(*by).agg(
        best("genre", "n_views").alias("genre"),
        F.max("n_views").alias("n_views"),
        count("*").alias("n_genres"),
    )


def compute_favourite_genres(tables: RatingTables, *user_columns: str) -> DataFrame:
    """Return each known user's most-viewed genre, along with ``user_columns`` from the users table."""
    favourites = get_most_viewed_genre(genre_views(tables), ["user_id"])
    return favourites.join(tables.users.select("user_id", *user_columns), "user_id")


def compute_genre_lift(tables: RatingTables, by: str = "occupation") -> DataFrame:
    """Compute each genre's ``share`` of a group's views and its ``lift`` relative to the overall share."""
    users = tables.having(by).users.select("user_id", by)
    views = lookup_join(
        tables.ratings.select("user_id", "movie_id", "rating"), users, "user_id"
    )
    movie_totals = views.groupBy(by, "movie_id").agg(
        count("*").alias("views"),
        F.sum("rating").alias("stars"),
        count("rating").alias("rated"),
    )
    group_genre_stats = materialize(
        movie_totals.join(split_movie_genres(tables.movies), "movie_id")
        .withColumn("genre", explode("genres"))
        .groupBy(by, "genre")
        .agg(
            F.sum("views").alias("n_views"),
            try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
        )
    )
    group_totals = group_genre_stats.groupBy(by).agg(
        F.sum("n_views").alias("group_views")
    )
    genre_totals = group_genre_stats.groupBy("genre").agg(
        F.sum("n_views").alias("genre_views")
    )
    share = col("n_views") / col("group_views")
    overall_share = (
        col("genre_views") / group_genre_stats.select(F.sum("n_views")).scalar()
    )
    return (
        group_genre_stats.join(group_totals, by)
        .join(genre_totals, "genre")
        .select(
            by,
            "genre",
            "n_views",
            share.alias("share"),
            (share / overall_share).alias("lift"),
            "avg_rating",
        )
    )
