"""Average ratings and top-rated movie rankings for groups of users."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, desc, explode, struct

from reelwords.functions.genres import split_genres
from reelwords.operators.facts import RatingTables
from reelwords.scaling import lookup_join, collect_ranked_list, top_per_group
from reelwords.sources.folders import materialize


def _avg_rating() -> Column:
    return col("star_sum") / col("n_ratings")


def aggregate_rating_totals(
    df: DataFrame, by: Sequence[str], weight_col: str
) -> DataFrame:
    """Compute ``n_ratings`` and ``star_sum`` per group, weighting each row by ``weight_col``."""
    return df.groupBy(*by).agg(
        F.sum(weight_col).alias("n_ratings"),
        F.sum(col(weight_col) * col("rating")).alias("star_sum"),
    )


def aggregate_movie_totals(tables: RatingTables, by: Sequence[str]) -> DataFrame:
    """Compute ``n_ratings`` and ``star_sum`` per group and movie id, excluding null group keys and ratings.

    ``by`` lists columns of the users or ratings table. The movies table is not needed yet, so a hot
    movie is aggregated map-side before any join can shuffle its rows into one partition.
    """
    tables = tables.having("rating", *by)
    user_columns = [name for name in by if name in tables.users.columns]
    rating_columns = [name for name in by if name not in user_columns]
    ratings = tables.ratings.select("user_id", "movie_id", "rating", *rating_columns)
    users = tables.counted(tables.users.select("user_id", *user_columns))
    return aggregate_rating_totals(
        lookup_join(ratings, users, "user_id"), [*by, "movie_id"], "copies"
    )


def title_totals(tables: RatingTables, by: Sequence[str]) -> DataFrame:
    """Aggregate facts into ``n_ratings`` and ``star_sum`` per group and title, merging movies with the same title."""
    titles = tables.counted(tables.having("title").movies.select("movie_id", "title"))
    weighted_sums = (
        F.sum(col(name) * col("copies")).alias(name)
        for name in ("n_ratings", "star_sum")
    )
    return (
        aggregate_movie_totals(tables, by)
        .join(titles, "movie_id")
        .groupBy(*by, "title")
        .agg(*weighted_sums)
    )


def compute_average_ratings(tables: RatingTables, by: str = "age") -> DataFrame:
    """Compute ``n_ratings`` and ``avg_rating`` for each title within each group of users."""
    return title_totals(tables, [by]).select(
        by, "title", "n_ratings", _avg_rating().alias("avg_rating")
    )


def rank_titles(totals: DataFrame, by: Sequence[str], k: int = 10) -> DataFrame:
    """Return the top ``k`` titles per group from ``title_totals`` by average rating, breaking ties by title."""
    top_k = top_per_group(
        totals.withColumn("avg_rating", _avg_rating()),
        by,
        [desc("avg_rating"), "title"],
        k,
    )
    return top_k.select(*by, "rank", "title", "n_ratings", "avg_rating")


def top_movies(tables: RatingTables, by: str = "age", k: int = 10) -> DataFrame:
    """Return the ``k`` top-rated titles for each group of users, with no minimum rating count."""
    return rank_titles(title_totals(tables, [by]), [by], k)


def collect_top_movie_lists(ranking: DataFrame, by: str = "age") -> DataFrame:
    """Collect a ranking into one ordered ``top_movies`` array per group, with groups in ascending order."""
    entries = collect_ranked_list(struct("title", "avg_rating"))
    return ranking.groupBy(by).agg(entries.alias("top_movies")).orderBy(by)


def top_movies_by_genre(
    tables: RatingTables, by: str = "age", k: int = 10
) -> DataFrame:
    """Return the ``k`` top-rated movies per group and genre, breaking ties by higher rating count, then lower id."""
    movies = tables.movies.select(
        "movie_id", "title", array_distinct(split_genres("genres")).alias("genres")
    )
    movie_stats = (
        aggregate_movie_totals(tables, [by])
        .join(movies, "movie_id")
        .withColumn("avg_rating", _avg_rating())
    )
    order_by = [desc("avg_rating"), desc("n_ratings"), "movie_id"]
    top_k = top_per_group(
        movie_stats.withColumn("genre", explode("genres")), [by, "genre"], order_by, k
    )
    return top_k.select(
        by, "genre", "rank", "movie_id", "title", "n_ratings", "avg_rating"
    )


def top_movies_damped(
    tables: RatingTables, by: str = "age", k: int = 10, prior_votes: int = 20
) -> DataFrame:
    """Like ``top_movies``, but rank by a Bayesian average with ``prior_votes`` votes at the group's mean rating.

    The resulting ``score`` keeps a title with a single five-star rating from dominating the ranking.
    """
    totals = materialize(title_totals(tables, [by]))
    group_means = totals.groupBy(by).agg(
        (F.sum("star_sum") / F.sum("n_ratings")).alias("group_mean")
    )
    score = (col("star_sum") + prior_votes * col("group_mean")) / (
        col("n_ratings") + prior_votes
    )
    scored = lookup_join(totals, group_means, by).withColumns(
        {"avg_rating": _avg_rating(), "score": score}
    )
    top_k = top_per_group(scored, [by], [desc("score"), "title"], k)
    return top_k.select(by, "rank", "title", "n_ratings", "avg_rating", "score")
