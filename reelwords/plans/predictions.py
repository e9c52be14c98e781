"""Queries that train models on the ratings."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelwords.models import audiences, biases, favourites, recommender, stars
from reelwords.operators.facts import RatingTables
from reelwords.sources.tables import load_table

# Ratings delivered on or after this date are held out from training for model evaluation.
HOLDOUT_START_DATE = datetime.date(2023, 11, 1)


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's score, adjusted for per-user rating bias."""
    return biases.bias_adjusted_ratings(load_table(spark, data_dir, "ratings"))


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ratings delivered before the holdout date and return actual and predicted holdout ratings."""
    ratings = load_table(spark, data_dir, "ratings")
    movies = load_table(spark, data_dir, "movies")
    return stars.predict_holdout_ratings(ratings, movies, HOLDOUT_START_DATE)


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top ten unrated movies, training on ratings delivered before the holdout date."""
    ratings = load_table(spark, data_dir, "ratings")
    return recommender.recommend_movies(
        ratings.filter(col("delivered_on") < HOLDOUT_START_DATE)
    )


def predict_favourite_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's actual favourite genre and the genre predicted from their demographics."""
    return favourites.predict_favourite_genres(RatingTables.load(spark, data_dir))


def viewer_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into ten segments by the distribution of genres they watch."""
    return audiences.segment_users_by_genre(RatingTables.load(spark, data_dir))
