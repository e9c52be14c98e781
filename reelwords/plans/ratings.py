"""Queries on the rating tables: joins, profiles, cohorts, audits and stored tables."""

import datetime
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelwords.jobs import deliveries
from reelwords.operators import audit, cohorts, facts, profiles
from reelwords.operators.facts import RatingTables
from reelwords.sources.datasets import save_dataset
from reelwords.sources.folders import make_scratch_folder
from reelwords.sources.tables import load_table

MONTHLY_MERGE_START_DATE = datetime.date(2023, 10, 1)
NEW_DELIVERY_START_DATE = datetime.date(2023, 12, 1)

FACTS_SQL = (
    "SELECT * FROM ratings JOIN movies USING (movie_id) JOIN viewers USING (user_id)"
)
IS_EMPLOYED_ADULT_SQL = "age <> 1 AND occupation NOT IN (0, 9, 10, 13, 19)"


def ratings_with_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join ratings with movies to add the title and genres."""
    return facts.join_ratings_with_movies(
        load_table(spark, data_dir, "ratings"), load_table(spark, data_dir, "movies")
    )


RATINGS_WITH_MOVIES_SQL = "SELECT user_id, movie_id, rating, title, genres FROM ratings JOIN movies USING (movie_id)"


def rating_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each rating with the movie's title and genres and the user's demographics."""
    return facts.build_rating_facts(RatingTables.load(spark, data_dir))


RATING_FACTS_SQL = f"SELECT user_id, gender, age, occupation, movie_id, title, genres, rating FROM ({FACTS_SQL})"


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's attributes with a nested array of their ratings; very large arrays are split into parts."""
    return profiles.nest_profiles(RatingTables.load(spark, data_dir))


# Returns one row per user, so it matches ``user_profiles`` only where ``n_parts`` is 1.
USER_PROFILES_SQL = f"""
SELECT user_id, gender, age, occupation,
       ceil(count(*) / {profiles.PART_SIZE})::INT AS n_parts, 0 AS part, count(*) AS n_ratings,
       list(struct_pack(title, rating, genres) ORDER BY title NULLS FIRST, rating NULLS FIRST, genres NULLS FIRST)
           AS ratings
FROM ({FACTS_SQL}) GROUP BY ALL
"""


def flatten_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the nested profiles, read them back, and flatten them into one row per rating."""
    saved_profiles = save_dataset(
        user_profiles(spark, data_dir),
        f"{make_scratch_folder(spark, 'flatten')}/profiles",
    )
    return profiles.flatten_profiles(saved_profiles)


FLATTENED_PROFILES_SQL = (
    f"SELECT user_id, gender, age, occupation, title, rating, genres FROM ({FACTS_SQL})"
)


def refresh_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill profiles from historical ratings, merge in the new batch, and report the changes per user."""
    tables = RatingTables.load(spark, data_dir)
    profile_table = deliveries.get_profile_table(
        spark, make_scratch_folder(spark, "profiles")
    )
    is_new = col("delivered_on") >= NEW_DELIVERY_START_DATE
    deliveries.refresh_profiles(
        profile_table,
        replace(tables, ratings=tables.ratings.filter(~is_new)),
        "history",
    )
    deliveries.refresh_profiles(
        profile_table,
        replace(tables, ratings=tables.ratings.filter(is_new)),
        "delivery",
    )
    return profiles.summarize_profiles(
        profile_table.read(derived=profiles.part_totals()),
        profile_table.read_change("delivery"),
    )


REFRESHED_PROFILES_SQL = f"""
SELECT user_id, count(*) AS n_ratings, count(*) FILTER (delivered_on >= DATE '2023-12-01') AS n_new,
       coalesce(sum(rating), 0)::BIGINT AS star_sum, count(DISTINCT title) AS n_titles,
       CASE n_new WHEN 0 THEN 'unchanged' WHEN n_ratings THEN 'inserted' ELSE 'updated' END AS status
FROM ({FACTS_SQL}) GROUP BY user_id
"""


def upsert_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of the latest rating per user and movie from an initial load and monthly upserts."""
    latest_ratings_table = deliveries.get_latest_ratings_table(
        spark, make_scratch_folder(spark, "latest-ratings")
    )
    deliveries.load_ratings_by_month(
        latest_ratings_table,
        load_table(spark, data_dir, "ratings"),
        MONTHLY_MERGE_START_DATE,
    )
    return latest_ratings_table.read()


LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at, delivered_on FROM ratings WHERE rating IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, delivered_on DESC, rating DESC)
"""


def employed_adults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employed adults with their view counts."""
    return cohorts.get_employed_adults(RatingTables.load(spark, data_dir))


EMPLOYED_ADULTS_SQL = f"""
SELECT user_id, gender, age, occupation, count(*) AS n_views
FROM ({FACTS_SQL}) WHERE {IS_EMPLOYED_ADULT_SQL} GROUP BY ALL
"""


def employed_adult_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total views and distinct movies across all employed adults."""
    return cohorts.employed_adult_views(RatingTables.load(spark, data_dir))


EMPLOYED_ADULT_VIEWS_SQL = f"""
SELECT count(*) AS n_views, count(DISTINCT movie_id) AS n_movies FROM ({FACTS_SQL}) WHERE {IS_EMPLOYED_ADULT_SQL}
"""


def cohort_views_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, users, movies and average rating by gender, age and occupation, with all subtotals."""
    return cohorts.build_cohort_views_cube(RatingTables.load(spark, data_dir))


COHORT_VIEWS_CUBE_SQL = f"""
SELECT grouping(gender, age, occupation)::INT AS rolled_up, gender, age, occupation, count(*) AS n_views,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating
FROM ({FACTS_SQL}) GROUP BY CUBE (gender, age, occupation) HAVING count(*) > 0
"""


def approx_cohort_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per age and occupation, and estimate distinct users and movies from the sketches."""
    sketches = cohorts.build_cohort_sketches(RatingTables.load(spark, data_dir))
    return cohorts.estimate_cohort_reach(
        save_dataset(sketches, f"{make_scratch_folder(spark, 'reach')}/sketches")
    )


# The exact counts that ``approx_cohort_reach`` estimates.
EXACT_COHORT_REACH_SQL = f"""
SELECT age, occupation, count(*) AS n_views, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM ({FACTS_SQL}) WHERE age IS NOT NULL AND occupation IS NOT NULL GROUP BY age, ROLLUP (occupation)
"""


def ratings_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the documented integrity constraints on ratings, movies and users."""
    return audit.audit_integrity(RatingTables.load(spark, data_dir))


INTEGRITY_AUDIT_SQL = r"""
WITH checked (check_name, passed) AS (
    SELECT 'unknown_movie', movie_id IN (SELECT movie_id FROM movies) FROM ratings
    UNION ALL SELECT 'unknown_user', user_id IN (SELECT user_id FROM viewers) FROM ratings
    UNION ALL SELECT 'bad_rating', rating BETWEEN 1 AND 5 FROM ratings
    UNION ALL SELECT 'repeated_pair', row_number() OVER (PARTITION BY user_id, movie_id) = 1 FROM ratings
    UNION ALL SELECT 'unrated_movie', movie_id IN (SELECT movie_id FROM ratings) FROM movies
    UNION ALL SELECT 'bad_title', regexp_matches(title, '\([0-9]{4}\)$') FROM movies
    UNION ALL SELECT 'bad_genres', string_split(genres, '|') <@ [
        'Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime', 'Documentary', 'Drama', 'Fantasy',
        'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi', 'Thriller', 'War', 'Western'
    ] FROM movies
    UNION ALL SELECT 'few_ratings', user_id IN (SELECT user_id FROM ratings GROUP BY 1 HAVING count(*) >= 20)
    FROM viewers
    UNION ALL SELECT 'bad_gender', gender IN ('M', 'F') FROM viewers
    UNION ALL SELECT 'bad_age', age IN (1, 18, 25, 35, 45, 50, 56) FROM viewers
    UNION ALL SELECT 'bad_occupation', occupation BETWEEN 0 AND 20 FROM viewers)
SELECT check_name, count(checked.check_name) AS n_rows, n_rows - count(*) FILTER (passed) AS n_failed
FROM unnest(['unknown_movie', 'unknown_user', 'bad_rating', 'repeated_pair', 'unrated_movie', 'bad_title',
             'bad_genres', 'few_ratings', 'bad_gender', 'bad_age', 'bad_occupation']) AS listed (check_name)
LEFT JOIN checked USING (check_name) GROUP BY 1
"""


def duplicate_movie_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies duplicated under multiple IDs and report how their ratings are split across the duplicates."""
    return audit.find_duplicate_movies(
        load_table(spark, data_dir, "movies"), load_table(spark, data_dir, "ratings")
    )


DUPLICATE_MOVIE_ENTRIES_SQL = """
WITH entries AS (
    SELECT movie_id, regexp_replace(trim(lower(title), ' '), ' +', ' ', 'g') AS spelling,
           count(user_id) AS n_ratings
    FROM movies LEFT JOIN ratings USING (movie_id) GROUP BY ALL)
SELECT movie_id, min(movie_id) OVER alike AS canonical_id, count(*) OVER alike AS n_entries, n_ratings,
       (sum(n_ratings) OVER alike)::BIGINT AS group_ratings
FROM entries WHERE spelling <> '' WINDOW alike AS (PARTITION BY spelling) QUALIFY n_entries > 1
"""
