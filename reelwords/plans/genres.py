"""Queries on the genres that users watch."""

from pyspark.sql import DataFrame, SparkSession

from reelwords.operators import genres
from reelwords.operators.facts import RatingTables
from reelwords.plans.ratings import FACTS_SQL


def explode_genres_sql(facts_sql: str) -> str:
    """Build SQL that explodes each row of ``facts_sql`` into one row per non-empty ``genre``."""
    return f"SELECT * FROM (SELECT *, unnest(string_split(genres, '|')) AS genre FROM ({facts_sql})) WHERE genre <> ''"


def favourites_sql(facts_sql: str, key_col: str = "user_id") -> str:
    """Build SQL that returns the occupation and favourite genre for each ``key_col`` value in ``facts_sql``."""
    return f"""
    SELECT {key_col}, occupation, genre, count(*) AS n_views, count(*) OVER (PARTITION BY {key_col}) AS n_genres,
           count(*) - lead(count(*), 1, 0) OVER by_views AS margin
    FROM ({explode_genres_sql(facts_sql)}) GROUP BY {key_col}, occupation, genre
    WINDOW by_views AS (PARTITION BY {key_col} ORDER BY count(*) DESC, genre)
    QUALIFY row_number() OVER by_views = 1
    """


def user_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per genre for every movie that each user rated."""
    return genres.explode_user_genres(RatingTables.load(spark, data_dir))


USER_GENRES_SQL = (
    f"SELECT user_id, movie_id, genre FROM ({explode_genres_sql(FACTS_SQL)})"
)


def favourite_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most-watched genre."""
    return genres.compute_favourite_genres(RatingTables.load(spark, data_dir))


FAVOURITE_GENRES_SQL = (
    f"SELECT user_id, genre, n_views, n_genres FROM ({favourites_sql(FACTS_SQL)})"
)


def genre_lift_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre lift: each genre's share of views within an occupation relative to its overall share."""
    return genres.compute_genre_lift(RatingTables.load(spark, data_dir))


GENRE_LIFT_SQL = f"""
SELECT occupation, genre, count(*) AS n_views,
       count(*) / sum(count(*)) OVER (PARTITION BY occupation) AS share,
       share / (sum(count(*)) OVER (PARTITION BY genre) / sum(count(*)) OVER ()) AS lift,
       avg(rating) AS avg_rating
FROM ({explode_genres_sql(FACTS_SQL)}) WHERE occupation IS NOT NULL GROUP BY occupation, genre
"""
