"""Backfill queries that replay a stored table through a streaming job and return the job's output.

The table is replayed in multiple batches, and the job is stopped and resumed between them.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from reelwords.operators.facts import RatingTables
from reelwords.plans.clustering import ASSIGNED_WORDS_SQL, start_centers
from reelwords.plans.correlations import (
    POPULATION_SQL,
    STUDY_PAIRS_SQL,
    indicator_correlation_sql,
)
from reelwords.plans.genres import favourites_sql
from reelwords.plans.rankings import top_titles_sql
from reelwords.plans.ratings import FACTS_SQL, IS_EMPLOYED_ADULT_SQL
from reelwords.plans.raw_files import VALID_RATING_LINES_SQL
from reelwords.sources.folders import make_scratch_folder
from reelwords.sources.tables import load_table
from reelwords.streaming import articles, ingest, tastes, viewing, word_labels
from reelwords.streaming.running import TEXT, read_file_stream, replay

DATED_FACTS_SQL = (
    f"SELECT *, make_timestamp(epoch_us(rated_at))::DATE AS rated_on FROM ({FACTS_SQL})"
)


def _backfill(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    arrival_col: str,
    start_job: Callable[[DataFrame, str], StreamingQuery],
    n_batches: int = 2,
) -> str:
    """Replay ``table_name`` through ``start_job(stream_df, output_dir)`` and return the output directory."""
    input_dir = make_scratch_folder(spark, "inbox")
    output_dir = make_scratch_folder(spark, "stream")
    replay(
        load_table(spark, data_dir, table_name),
        arrival_col,
        deliver=lambda batch_df: batch_df.write.parquet(input_dir, mode="append"),
        start=lambda: start_job(
            read_file_stream(spark, input_dir, table_name), output_dir
        ),
        n_deliveries=n_batches,
    )
    return output_dir


def _backfill_ratings(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[[RatingTables, str], StreamingQuery],
) -> str:
    tables = RatingTables.load(spark, data_dir)

    def start_query(stream_df: DataFrame, output_dir: str) -> StreamingQuery:
        return start_job(replace(tables, ratings=stream_df), output_dir)

    return _backfill(spark, data_dir, "ratings", "delivered_on", start_query)


def _backfill_words(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[..., StreamingQuery],
    n_batches: int,
) -> str:
    centers = start_centers(spark, data_dir)

    def start_query(stream_df: DataFrame, output_dir: str) -> StreamingQuery:
        return start_job(stream_df, centers, output_dir)

    return _backfill(spark, data_dir, "word_list", "word_id", start_query, n_batches)


def stream_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the rating lines as a stream of text files and aggregate the parsed ratings per movie."""
    input_dir = make_scratch_folder(spark, "inbox")
    output_dir = make_scratch_folder(spark, "stream")
    replay(
        load_table(spark, data_dir, "rating_lines"),
        "line_id",
        deliver=lambda batch_df: batch_df.select("line")
        .write.mode("append")
        .text(input_dir),
        start=lambda: ingest.start_ingest(
            read_file_stream(spark, input_dir, TEXT), output_dir
        ),
        n_deliveries=3,
    )
    return (
        ingest.read_ingested_ratings(spark, output_dir)
        .groupBy("movie_id")
        .agg(
            count("*").alias("n_ratings"),
            count_distinct("user_id").alias("n_users"),
            F.sum("rating").alias("star_sum"),
        )
    )


INGESTED_RATINGS_SQL = f"""
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, sum(rating)::BIGINT AS star_sum
FROM ({VALID_RATING_LINES_SQL}) GROUP BY movie_id
"""


def stream_employed_adult_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily movie views by employed adults, and how many of those events arrived late."""
    return viewing.daily_views_table(
        spark, _backfill_ratings(spark, data_dir, viewing.start_daily_views)
    ).read()


DAILY_VIEWS_SQL = f"""
SELECT rated_on, count(*) AS n_views, count(*) FILTER (delivered_on > rated_on) AS n_late
FROM ({DATED_FACTS_SQL}) WHERE rated_on IS NOT NULL AND {IS_EMPLOYED_ADULT_SQL} GROUP BY rated_on
"""


def stream_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ten highest-rated titles per month and age range as ratings arrive."""
    output_dir = _backfill_ratings(spark, data_dir, viewing.start_monthly_ranking)
    return viewing.monthly_ranking_table(spark, output_dir).read()


MONTHLY_TOP_MOVIES_SQL = top_titles_sql(
    f"SELECT *, date_trunc('month', rated_on)::DATE AS month_start FROM ({DATED_FACTS_SQL})",
    "month_start, age",
)


def stream_favourite_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's favourite genre and its margin over the runner-up as ratings arrive."""
    output_dir = _backfill_ratings(spark, data_dir, tastes.start_favourites)
    return (
        tastes.favourites_table(spark, output_dir)
        .read()
        .select("user_id", "genre", "n_views", "margin")
    )


FAVOURITE_MARGINS_SQL = (
    f"SELECT user_id, genre, n_views, margin FROM ({favourites_sql(FACTS_SQL)})"
)


def stream_correlation_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the study's occupation-genre correlations as users' favourite genres change."""
    output_dir = _backfill_ratings(spark, data_dir, tastes.start_correlation_study)
    return (
        tastes.correlations_table(spark, output_dir)
        .read()
        .select("occupation", "genre", "n", "n_both", "r")
    )


STUDY_CORRELATIONS_SQL = f"""
SELECT occupation, genre, n, n_both, r FROM ({indicator_correlation_sql(POPULATION_SQL, STUDY_PAIRS_SQL)})
"""


def stream_page_small_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each article's small-word ratio as newly fetched versions arrive."""
    output_dir = _backfill(
        spark, data_dir, "article_pages", "page_id", articles.start_article_shares
    )
    return articles.article_ratios_table(spark, output_dir).read().drop("fetched_at")


def stream_assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming word to the nearest initial cluster centre."""
    return word_labels.read_labelled_words(
        spark,
        _backfill_words(spark, data_dir, word_labels.start_labelling, n_batches=2),
    )


LABELLED_WORDS_SQL = f"""
SELECT word_id, word, cluster_id, distance FROM word_list JOIN ({ASSIGNED_WORDS_SQL}) USING (word)
"""


def stream_word_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each word to the nearest centre on arrival, updating the centres after each sixth of the id range."""
    return word_labels.read_learned_labels(
        spark, _backfill_words(spark, data_dir, word_labels.start_learning, n_batches=6)
    )
