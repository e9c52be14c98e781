"""Queries that correlate flags, user groups, genres and movies."""

from pyspark.sql import DataFrame, SparkSession

from reelwords.codes import TRIAL_GENRE, TRIAL_OCCUPATION
from reelwords.operators import co_ratings, correlation
from reelwords.operators.facts import RatingTables
from reelwords.plans.genres import favourites_sql
from reelwords.plans.ratings import FACTS_SQL
from reelwords.sources.tables import load_table

POPULATION_SQL = (
    f"SELECT * FROM ({favourites_sql(FACTS_SQL)}) WHERE occupation IS NOT NULL"
)
TRIAL_PAIR_SQL = "SELECT 12 AS occupation, 'Fantasy' AS genre"
STUDY_PAIRS_SQL = """
SELECT occupation, unnest(['Children''s', 'Documentary', 'Film-Noir', 'Horror', 'Sci-Fi']) AS genre
FROM (SELECT unnest([2, 9, 10, 12, 15]) AS occupation)
"""
OBSERVED_PAIRS_SQL = """
SELECT occupation, unnest((SELECT list(DISTINCT genre) FROM population)) AS genre
FROM (SELECT DISTINCT occupation FROM population)
"""


def indicator_correlation_sql(population_sql: str, pairs_sql: str) -> str:
    """Build SQL that correlates the indicators of each occupation-genre pair over the rows of ``population_sql``."""
    return f"""
    WITH population AS ({population_sql}), flags AS (
        SELECT pair.*, (member.occupation = pair.occupation)::INT AS x, (member.genre = pair.genre)::INT AS y
        FROM ({pairs_sql}) AS pair LEFT JOIN population AS member ON true)
    SELECT occupation, genre, count(x) AS n, count(*) FILTER (x = 1) AS n_occupation,
           count(*) FILTER (y = 1) AS n_genre, count(*) FILTER (x * y = 1) AS n_both,
           nullif(corr(x, y), 'NaN') AS r
    FROM flags GROUP BY ALL
    """


def _attribute_correlation_sql(attribute: str) -> str:
    population_sql = f"""
    SELECT {attribute}::VARCHAR AS occupation, genre
    FROM ({favourites_sql(FACTS_SQL)}) JOIN viewers USING (user_id) WHERE {attribute} IS NOT NULL
    """
    return f"""
    SELECT '{attribute}' AS attribute, occupation AS group_value, genre, n, n_both, r
    FROM ({indicator_correlation_sql(population_sql, OBSERVED_PAIRS_SQL)})
    """


def _load_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.build_user_population(RatingTables.load(spark, data_dir))


def pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of two boolean columns over the whole table."""
    return correlation.pearson(load_table(spark, data_dir, "flag_pairs"))


PEARSON_SQL = """
SELECT count(*) AS n, nullif(corr(x::INT, y::INT), 'NaN') AS r FROM flag_pairs WHERE x IS NOT NULL AND y IS NOT NULL
"""


def pearson_by_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of two boolean columns per study, with the underlying counts."""
    return correlation.correlate_flags(
        load_table(spark, data_dir, "flag_pairs"), by=["study_id"]
    )


PEARSON_BY_STUDY_SQL = """
SELECT study_id, count(x = y) AS n, count(y) FILTER (x) AS n_x, count(x) FILTER (y) AS n_y,
       count(*) FILTER (x AND y) AS n_both, nullif(corr(x::INT, y::INT), 'NaN') AS r
FROM flag_pairs GROUP BY study_id
"""


def indicator_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each user is a programmer and whether their favourite genre is fantasy."""
    return correlation.build_indicator_pairs(
        _load_population(spark, data_dir), TRIAL_OCCUPATION, TRIAL_GENRE
    )


INDICATOR_PAIRS_SQL = f"SELECT user_id, occupation = 12 AS x, genre = 'Fantasy' AS y FROM ({POPULATION_SQL})"


def occupation_genre_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate being a programmer with having fantasy as the favourite genre."""
    return correlation.compute_correlation_study(
        _load_population(spark, data_dir), [TRIAL_OCCUPATION], [TRIAL_GENRE]
    )


TRIAL_CORRELATION_SQL = indicator_correlation_sql(POPULATION_SQL, TRIAL_PAIR_SQL)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each occupation with each favourite genre, using one observation per user."""
    return correlation.compute_correlation_matrix(_load_population(spark, data_dir))


CORRELATION_MATRIX_SQL = indicator_correlation_sql(POPULATION_SQL, OBSERVED_PAIRS_SQL)


def correlation_matrix_per_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each occupation with each primary movie genre, using one observation per rating."""
    return correlation.compute_correlation_matrix(
        correlation.build_rating_population(RatingTables.load(spark, data_dir))
    )


CORRELATION_MATRIX_PER_RATING_SQL = indicator_correlation_sql(
    favourites_sql(
        f"SELECT *, row_number() OVER () AS fact FROM ({FACTS_SQL}) WHERE occupation IS NOT NULL",
        "fact",
    ),
    OBSERVED_PAIRS_SQL,
)


def demographic_genre_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each age range and each gender with each favourite genre."""
    return correlation.compute_demographic_correlations(
        RatingTables.load(spark, data_dir)
    )


DEMOGRAPHIC_CORRELATION_SQL = f"{_attribute_correlation_sql('age')} UNION ALL {_attribute_correlation_sql('gender')}"


def occupation_movie_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each occupation with having watched each movie."""
    return correlation.compute_occupation_movie_correlation(
        RatingTables.load(spark, data_dir)
    )


OCCUPATION_MOVIE_CORRELATION_SQL = f"""
WITH seen AS (SELECT DISTINCT user_id, occupation, movie_id FROM ({FACTS_SQL}) WHERE occupation IS NOT NULL),
counts AS (
    SELECT DISTINCT occupation, movie_id, (count(DISTINCT user_id) OVER ())::DOUBLE AS n,
           count(DISTINCT user_id) OVER (PARTITION BY occupation) AS n_occupation,
           count(*) OVER (PARTITION BY movie_id) AS n_movie,
           count(*) OVER (PARTITION BY occupation, movie_id) AS n_both
    FROM seen)
SELECT occupation, movie_id, n_occupation, n_movie, n_both,
       (n * n_both - n_occupation * n_movie)
           / nullif(sqrt((n - n_occupation) * n_occupation * n_movie * (n - n_movie)), 0) AS r
FROM counts
"""


def movie_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating correlation for each pair of movies with at least ten users in common."""
    return co_ratings.compute_movie_similarity(load_table(spark, data_dir, "ratings"))


MOVIE_SIMILARITY_SQL = """
WITH scores AS (
    SELECT user_id, movie_id, sum(rating) / count(*) AS score FROM ratings WHERE rating IS NOT NULL GROUP BY ALL)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_users,
       CASE WHEN min(a.score) < max(a.score) AND min(b.score) < max(b.score) THEN corr(a.score, b.score) END AS r
FROM scores AS a JOIN scores AS b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY ALL HAVING count(*) >= 10
"""


def correlation_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupation-genre study's correlations with 95% bootstrap intervals, to check sign stability."""
    with_intervals = correlation.add_confidence_intervals(
        correlation.compute_correlation_study(_load_population(spark, data_dir))
    )
    return with_intervals.select(
        "occupation", "genre", "n_both", "r", "r_low", "r_high"
    )
