"""Baseline rating model: the global mean plus a movie bias and a user bias."""

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from reelwords.codes import MAX_RATING, MIN_RATING
from reelwords.scaling import repeated_lookup
from reelwords.sources.folders import ScratchSpace, materialize


@dataclass(frozen=True)
class BiasModel:
    """A fitted model. ``movies`` and ``users`` hold an id, ``n_ratings``, ``avg_rating`` and ``offset`` (the bias)."""

    mean: float
    movies: DataFrame
    users: DataFrame


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep ratings between ``MIN_RATING`` and ``MAX_RATING``, inclusive."""
    return ratings.filter(col("rating").between(MIN_RATING, MAX_RATING))


def fit_biases(
    ratings: DataFrame, iterations: int = 10, damping: float = 10
) -> BiasModel:
    """Fit movie and user biases alternately, each as the damped mean residual with the other held fixed.

    ``damping`` acts like that many extra ratings with zero residual. Out-of-range ratings are ignored; if no
    valid ratings remain, the mean defaults to the midpoint of the rating scale.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    pairs = materialize(
        filter_valid_ratings(ratings)
        .groupBy("user_id", "movie_id")
        .agg(count("*").alias("n"), F.sum("rating").alias("stars"))
    )
    mean = (
        pairs.agg(F.sum("stars") / F.sum("n")).first()[0]
        or (MIN_RATING + MAX_RATING) / 2
    )

    agg_exprs = [
        expr("sum(n) AS n_ratings"),
        expr("sum(stars) / sum(n) AS avg_rating"),
        (
            F.sum(expr("stars - n * offset") - col("n") * mean) / (F.sum("n") + damping)
        ).alias("offset"),
    ]

    def compute_biases(key: str, with_fixed_bias: DataFrame) -> DataFrame:
        return with_fixed_bias.groupBy(key).agg(*agg_exprs)

    with ExitStack() as stack:
        scratch = stack.enter_context(ScratchSpace())
        movies = materialize(
            compute_biases("movie_id", pairs.withColumn("offset", lit(0.0)))
        )
        join_movies = stack.enter_context(repeated_lookup(pairs, movies, "movie_id"))
        users = materialize(compute_biases("user_id", join_movies(movies)))
        join_users = stack.enter_context(repeated_lookup(pairs, users, "user_id"))
        for iteration in range(2, iterations + 1):
            store = materialize if iteration == iterations else scratch.replace
            movies = store(compute_biases("movie_id", join_users(users)))
            users = compute_biases("user_id", join_movies(movies))
    return BiasModel(mean, movies, users)


def bias_adjusted_ratings(
    ratings: DataFrame, iterations: int = 10, damping: float = 10
) -> DataFrame:
    """Return each movie's raw mean rating and its ``adjusted_rating``, corrected for user bias."""
    biases = fit_biases(ratings, iterations, damping)
    return biases.movies.withColumn(
        "adjusted_rating", col("offset") + biases.mean
    ).drop("offset")
