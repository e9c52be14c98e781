"""Predict the star rating that a user will give a movie."""

import datetime
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    zeroifnull,
)

from reelwords.codes import MAX_RATING, MIN_RATING
from reelwords.models.biases import BiasModel, fit_biases, filter_valid_ratings
from reelwords.operators.genres import split_movie_genres
from reelwords.scaling import lookup_join
from reelwords.sources.folders import materialize

_BIAS_ITERATIONS = 2
_DAMPING = 5


def _add_baseline(df: DataFrame, biases: BiasModel) -> DataFrame:
    """Add the ``baseline`` rating for each row's user and movie. Unknown users and movies have zero bias."""
    joined = df.withColumn("baseline", lit(biases.mean))
    for join_key, bias_df in (("movie_id", biases.movies), ("user_id", biases.users)):
        joined = lookup_join(
            joined, bias_df.select(join_key, "offset"), join_key, "left", skew_of=df
        )
        joined = joined.withColumn(
            "baseline", col("baseline") + zeroifnull("offset")
        ).drop("offset")
    return joined


@dataclass(frozen=True)
class StarModel:
    """A rating model of baseline biases plus ``taste``, each user's damped mean residual for a genre."""

    biases: BiasModel
    genres: DataFrame
    tastes: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, movies: DataFrame) -> "StarModel":
        """Fit the model, ignoring out-of-range ratings."""
        biases = fit_biases(ratings, _BIAS_ITERATIONS, _DAMPING)
        biases = replace(biases, users=materialize(biases.users))
        genres = split_movie_genres(movies)
        valid_ratings = filter_valid_ratings(ratings).select(
            "user_id", "movie_id", "rating"
        )
        with_genres = lookup_join(
            _add_baseline(valid_ratings, biases),
            genres,
            "movie_id",
            skew_of=valid_ratings,
        )
        by_genre = with_genres.withColumn("genre", explode("genres"))
        genre_bias = F.sum(col("rating") - col("baseline")) / (count("*") + _DAMPING)
        return cls(
            biases,
            genres,
            materialize(
                by_genre.groupBy("user_id", "genre").agg(genre_bias.alias("taste"))
            ),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``predicted`` rating to distinct rows with a ``user_id`` and ``movie_id``. Unknown ids are allowed."""
        with_genres = lookup_join(
            _add_baseline(pairs, self.biases),
            self.genres,
            "movie_id",
            "left",
            skew_of=pairs,
        )
        by_genre = with_genres.withColumn("genre", explode_outer("genres")).drop(
            "genres"
        )
        with_genre_bias = lookup_join(
            by_genre, self.tastes, "user_id", "left", skew_of=pairs, also_on=["genre"]
        )
        prediction = col("baseline") + avg(zeroifnull("taste"))
        clipped = greatest(lit(MIN_RATING), least(lit(MAX_RATING), prediction))
        return (
            with_genre_bias.groupBy(*pairs.columns, "baseline")
            .agg(clipped.alias("predicted"))
            .drop("baseline")
        )


def predict_holdout_ratings(
    ratings: DataFrame, movies: DataFrame, holdout_start: datetime.date
) -> DataFrame:
    """Train on ratings delivered before ``holdout_start`` and predict those delivered on or after it.

    Return one row per held-out user and movie: the rating count (``n_held_out``), mean (``actual``) and ``predicted``.
    """
    is_holdout = col("delivered_on") >= holdout_start
    holdout = (
        filter_valid_ratings(ratings.filter(is_holdout))
        .groupBy("user_id", "movie_id")
        .agg(count("*").alias("n_held_out"), avg("rating").alias("actual"))
    )
    return StarModel.fit(ratings.filter(~is_holdout), movies).predict(holdout)
