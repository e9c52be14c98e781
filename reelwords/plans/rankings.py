"""Queries for average ratings and top-N rankings."""

from pyspark.sql import DataFrame, SparkSession

from reelwords.operators import rankings
from reelwords.operators.facts import RatingTables
from reelwords.plans.ratings import FACTS_SQL


def top_titles_sql(facts_sql: str, group_col: str) -> str:
    """Build SQL that returns the ten highest-rated titles for each ``group_col`` value in ``facts_sql``."""
    return f"""
    SELECT {group_col}, row_number() OVER (PARTITION BY {group_col} ORDER BY avg_rating DESC, title)::INT AS rank,
           title, n_ratings, avg_rating
    FROM (SELECT {group_col}, title, count(*) AS n_ratings, sum(rating) / count(*) AS avg_rating
          FROM (SELECT {group_col}, title, rating FROM ({facts_sql})) WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
    QUALIFY rank <= 10
    """


def top_lists_sql(facts_sql: str) -> str:
    """Build SQL that collects the ten highest-rated titles per age range in ``facts_sql`` into an ordered list."""
    return f"""
    SELECT age, list(struct_pack(title, avg_rating) ORDER BY rank) AS top_movies
    FROM ({top_titles_sql(facts_sql, "age")}) GROUP BY age ORDER BY age
    """


def average_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average rating per age range and title."""
    return rankings.compute_average_ratings(RatingTables.load(spark, data_dir))


AVERAGE_RATINGS_SQL = f"""
SELECT age, title, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ({FACTS_SQL}) WHERE age IS NOT NULL AND title IS NOT NULL AND rating IS NOT NULL GROUP BY ALL
"""


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated titles per age range."""
    return rankings.top_movies(RatingTables.load(spark, data_dir))


TOP_MOVIES_SQL = top_titles_sql(FACTS_SQL, "age")


def top_movies_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated titles per occupation."""
    return rankings.top_movies(RatingTables.load(spark, data_dir), by="occupation")


TOP_MOVIES_BY_OCCUPATION_SQL = top_titles_sql(FACTS_SQL, "occupation")


def top_movie_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each age range's top ten titles into an ordered list, with rows sorted by ascending age."""
    return rankings.collect_top_movie_lists(top_movies(spark, data_dir))


TOP_MOVIE_LISTS_SQL = top_lists_sql(FACTS_SQL)


def top_movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies per age range and genre."""
    return rankings.top_movies_by_genre(RatingTables.load(spark, data_dir))


TOP_MOVIES_BY_GENRE_SQL = f"""
WITH rated AS (
    SELECT age, movie_id, title, genres, count(*) AS n_ratings, sum(rating) / count(*) AS avg_rating
    FROM ({FACTS_SQL}) WHERE age IS NOT NULL AND rating IS NOT NULL GROUP BY ALL)
SELECT age, genre,
       row_number() OVER (PARTITION BY age, genre ORDER BY avg_rating DESC, n_ratings DESC, movie_id)::INT AS rank,
       movie_id, title, n_ratings, avg_rating
FROM (SELECT *, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM rated)
WHERE genre <> '' QUALIFY rank <= 10
"""


def top_movies_damped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles per age range by Bayesian average, so a single five-star rating cannot dominate."""
    return rankings.top_movies_damped(RatingTables.load(spark, data_dir))


TOP_MOVIES_DAMPED_SQL = f"""
WITH scored AS (
    SELECT age, title, count(*) AS n_ratings, avg(rating) AS avg_rating,
           (sum(rating) + 20 * (sum(sum(rating)) OVER peers / sum(count(*)) OVER peers)) / (count(*) + 20) AS score
    FROM ({FACTS_SQL}) WHERE age IS NOT NULL AND title IS NOT NULL AND rating IS NOT NULL
    GROUP BY age, title WINDOW peers AS (PARTITION BY age))
SELECT age, row_number() OVER (PARTITION BY age ORDER BY score DESC, title)::INT AS rank,
       title, n_ratings, avg_rating, score
FROM scored QUALIFY rank <= 10
"""
