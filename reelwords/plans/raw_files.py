"""Queries on the raw rating, movie and user files.

The data directory stores each file as a table of raw lines. The queries export these tables as text and then run
the same readers and jobs as the CLI, writing their output to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, sequence

from reelwords.concurrency import run_in_parallel
from reelwords.jobs import rating_files
from reelwords.jobs.rating_files import RatingFiles
from reelwords.jobs.ratings_report import write_report
from reelwords.jobs.screening import validate_files
from reelwords.operators.audit import find_invalid_lines
from reelwords.operators.profiles import USER_COLUMNS, merge_profile_parts
from reelwords.plans.correlations import (
    STUDY_PAIRS_SQL,
    TRIAL_PAIR_SQL,
    indicator_correlation_sql,
)
from reelwords.plans.genres import favourites_sql
from reelwords.plans.rankings import top_lists_sql, top_titles_sql
from reelwords.plans.ratings import IS_EMPLOYED_ADULT_SQL
from reelwords.sources import delimited
from reelwords.sources.datasets import export_lines, save_dataset
from reelwords.sources.folders import make_scratch_folder
from reelwords.sources.tables import load_table

LINE_TABLES = ("rating_lines", "movie_lines", "user_lines")


def _export_line_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[str, str]:
    """Export a line table as text files and return the text and quarantine paths."""
    scratch_dir = make_scratch_folder(spark, table_name)
    return (
        export_lines(load_table(spark, data_dir, table_name), f"{scratch_dir}/text"),
        f"{scratch_dir}/quarantine",
    )


def _export_rating_files(
    spark: SparkSession, data_dir: str, in_order: bool = False
) -> tuple[RatingFiles, str]:
    """Export all three line tables as text, sorted if ``in_order``, and return their paths and a job output path."""
    scratch_dir = make_scratch_folder(spark, "rating-files")

    def export_table(table_name: str) -> str:
        lines_df = load_table(spark, data_dir, table_name)
        return export_lines(
            lines_df.orderBy("line_id") if in_order else lines_df,
            f"{scratch_dir}/{table_name}",
        )

    return (
        RatingFiles(*run_in_parallel(spark, export_table, LINE_TABLES)),
        f"{scratch_dir}/output",
    )


def _parsed_lines_sql(table_name: str, **field_types: str) -> str:
    """Build SQL that parses the lines of ``table_name`` into typed fields, with a ``reason`` for malformed lines."""
    field_exprs = (
        (
            f"CASE WHEN regexp_full_match(field[{i}], '[+-]?[0-9]+') THEN try_cast(field[{i}] AS {sql_type}) END AS {name}"
            if sql_type != "TEXT"
            else f"field[{i}] AS {name}"
        )
        for i, (name, sql_type) in enumerate(field_types.items(), start=1)
    )
    cast_failed_sql = " OR ".join(
        f"{name} IS NULL"
        for name, sql_type in field_types.items()
        if sql_type != "TEXT"
    )
    return f"""
    SELECT line_id, line, {", ".join(field_exprs)},
           CASE WHEN len(field) <> {len(field_types)} THEN 'field_count' WHEN {cast_failed_sql} THEN 'not_integer' END AS reason
    FROM (SELECT *, string_split(line, '::') AS field FROM {table_name})
    """


PARSED_RATINGS_SQL = _parsed_lines_sql(
    "rating_lines", user_id="BIGINT", movie_id="BIGINT", rating="INT", seconds="TEXT"
)
PARSED_MOVIES_SQL = _parsed_lines_sql(
    "movie_lines", movie_id="BIGINT", title="TEXT", genres="TEXT"
)
PARSED_USERS_SQL = _parsed_lines_sql(
    "user_lines",
    user_id="BIGINT",
    gender="TEXT",
    age="INT",
    occupation="INT",
    zip="TEXT",
)
LINE_FACTS_SQL = f"""
SELECT u.line_id AS user_line, user_id, gender, age, occupation, movie_id, title, genres, rating
FROM ({PARSED_RATINGS_SQL}) AS r
JOIN ({PARSED_MOVIES_SQL}) AS m USING (movie_id) JOIN ({PARSED_USERS_SQL}) AS u USING (user_id)
WHERE coalesce(r.reason, m.reason, u.reason) IS NULL
"""


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid lines of the ratings file as typed rows."""
    return delimited.read_ratings(
        spark, *_export_line_table(spark, data_dir, "rating_lines")
    )


VALID_RATING_LINES_SQL = f"""
SELECT user_id, movie_id, rating,
       CASE WHEN regexp_full_match(seconds, '[0-9]{{1,10}}') THEN to_timestamp(seconds::BIGINT) END AS rated_at
FROM ({PARSED_RATINGS_SQL}) WHERE reason IS NULL
"""


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid lines of the movies file as typed rows, with genres as an array."""
    return delimited.read_movies(
        spark, *_export_line_table(spark, data_dir, "movie_lines")
    )


VALID_MOVIE_LINES_SQL = f"""
SELECT movie_id, title, list_filter(string_split(genres, '|'), lambda genre: genre <> '') AS genres
FROM ({PARSED_MOVIES_SQL}) WHERE reason IS NULL
"""


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid lines of the users file as typed rows."""
    return delimited.read_users(
        spark, *_export_line_table(spark, data_dir, "user_lines")
    )


VALID_USER_LINES_SQL = f"SELECT user_id, gender, age, occupation, zip FROM ({PARSED_USERS_SQL}) WHERE reason IS NULL"


def validate_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a report of the raw lines that preparation would reject, drop or fan out, with the reason."""
    invalid_df = find_invalid_lines(
        *(load_table(spark, data_dir, table_name) for table_name in LINE_TABLES)
    )
    return save_dataset(
        invalid_df, f"{make_scratch_folder(spark, 'validation')}/report"
    )


LINE_VALIDATION_SQL = f"""
WITH r AS ({PARSED_RATINGS_SQL}), m AS ({PARSED_MOVIES_SQL}), u AS ({PARSED_USERS_SQL}),
labelled (file_name, line_id, line, reason) AS (
    SELECT 'ratings', line_id, line, coalesce(reason, CASE
        WHEN movie_id NOT IN (SELECT movie_id FROM m WHERE m.reason IS NULL) THEN 'unknown_movie'
        WHEN user_id NOT IN (SELECT user_id FROM u WHERE u.reason IS NULL) THEN 'unknown_user' END) FROM r
    UNION ALL SELECT 'movies', line_id, line, coalesce(reason, CASE
        WHEN line_id > min(line_id) OVER (PARTITION BY movie_id, reason) THEN 'repeated_id' END) FROM m
    UNION ALL SELECT 'users', line_id, line, coalesce(reason, CASE
        WHEN line_id > min(line_id) OVER (PARTITION BY user_id, reason) THEN 'repeated_id' END) FROM u)
SELECT * FROM labelled
"""
INVALID_LINES_SQL = f"SELECT * FROM ({LINE_VALIDATION_SQL}) WHERE reason IS NOT NULL"


def screen_rating_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every line of the three raw files as accepted or invalid, and count the lines per outcome."""
    return validate_files(spark, *_export_rating_files(spark, data_dir, in_order=True))


LINE_OUTCOMES_SQL = f"""
SELECT file_name, coalesce(reason, 'accepted') AS outcome, count(*) AS n_lines,
       min(line_no) AS first_line_no, arg_min(line, line_no) AS first_line
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no FROM ({LINE_VALIDATION_SQL}))
GROUP BY ALL
"""


def prepare_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the three raw files into nested profiles, save them and return one profile per user line."""
    parts_df = rating_files.prepare_profiles(
        spark, *_export_rating_files(spark, data_dir)
    )
    profiles_df = merge_profile_parts(parts_df).withColumn(
        "line", explode(sequence(lit(1), "user_copies"))
    )
    return profiles_df.select(*USER_COLUMNS, "n_ratings", "ratings")


LINE_PROFILES_SQL = f"""
SELECT user_id, gender, age, occupation, count(*) AS n_ratings,
       list(struct_pack(title, rating, genres) ORDER BY title, rating, genres) AS ratings
FROM ({LINE_FACTS_SQL}) GROUP BY user_line, user_id, gender, age, occupation
"""


def employed_adult_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movie views by employed adults from the three raw files."""
    return rating_files.count_employed_adult_views(
        spark, *_export_rating_files(spark, data_dir)
    )


LINE_EMPLOYED_ADULT_VIEWS_SQL = f"""
SELECT count(*) AS n_views, count(DISTINCT movie_id) AS n_movies
FROM ({LINE_FACTS_SQL}) WHERE {IS_EMPLOYED_ADULT_SQL}
"""


def top_movie_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten highest-rated movies per age range from the three raw files."""
    return rating_files.list_top_movies(spark, *_export_rating_files(spark, data_dir))


LINE_TOP_MOVIE_LISTS_SQL = top_lists_sql(LINE_FACTS_SQL)


def correlation_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the study's five occupations with its five favourite genres, using the three raw files."""
    return rating_files.study_correlations(
        spark, *_export_rating_files(spark, data_dir)
    )


LINE_CORRELATION_STUDY_SQL = indicator_correlation_sql(
    favourites_sql(LINE_FACTS_SQL, "user_line"), STUDY_PAIRS_SQL
)


def ratings_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the three raw files once and report profiles, views, top-ten lists and a correlation."""
    return write_report(spark, *_export_rating_files(spark, data_dir))


RATINGS_REPORT_SQL = f"""
WITH facts AS ({LINE_FACTS_SQL})
SELECT 'profiles' AS section, NULL::INT AS code, NULL::TEXT AS item, count(DISTINCT user_line)::DOUBLE AS value
FROM facts
UNION ALL SELECT 'views', NULL, NULL, count(*) FROM facts WHERE {IS_EMPLOYED_ADULT_SQL}
UNION ALL SELECT 'top', age, title, avg_rating FROM ({top_titles_sql("FROM facts", "age")})
UNION ALL SELECT 'correlation', occupation, genre, r
FROM ({indicator_correlation_sql(favourites_sql("FROM facts", "user_line"), TRIAL_PAIR_SQL)})
"""
