"""Daily view counts and monthly rankings, updated from a stream of ratings.

In ``tables``, ``ratings`` is the stream, and the movies and users are static. Ratings can arrive months
late and must still be counted, so no watermark is used.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, trunc
from pyspark.sql.streaming import StreamingQuery

from reelwords.functions.dates import utc_date
from reelwords.operators.cohorts import is_employed_adult
from reelwords.operators.facts import RatingTables, build_rating_facts
from reelwords.operators.rankings import rank_titles, title_totals
from reelwords.sources.keyed_table import KeyedTable
from reelwords.streaming.running import start_foreach_batch

_RANKING_KEY = ["month_start", "age"]


def daily_views_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of employed adults' ``n_views`` and ``n_late`` (delivered on a later day) per UTC rating date."""
    schema = "rated_on date, n_views bigint, n_late bigint"
    return KeyedTable(
        spark, f"{output}/daily_views", schema, ["rated_on"], found_by=["rated_on"]
    )


def start_daily_views(
    tables: RatingTables, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``daily_views_table``. Late ratings count towards their event date."""
    daily_views = daily_views_table(tables.ratings.sparkSession, output)
    cohort = tables.where_users(is_employed_adult())

    def process_batch(ratings: DataFrame, change_id: str) -> None:
        facts = build_rating_facts(
            replace(cohort, ratings=ratings).having("rated_at"),
            "rated_at",
            "delivered_on",
        )
        increments = (
            facts.withColumn("rated_on", utc_date("rated_at"))
            .groupBy("rated_on")
            .agg(
                count("*").alias("n_views"),
                count_if(col("delivered_on") > col("rated_on")).alias("n_late"),
            )
        )
        daily_views.add(increments, change_id)

    return start_foreach_batch(tables.ratings, output, process_batch, interval)


def monthly_ranking_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of top-rated titles per UTC rating month and age range."""
    schema = "month_start date, age int, rank int, title string, n_ratings bigint, avg_rating double"
    return KeyedTable(spark, f"{output}/ranking", schema, [*_RANKING_KEY, "rank"])


def start_monthly_ranking(
    tables: RatingTables, output: str, interval: str | None = None, k: int = 10
) -> StreamingQuery:
    """Start a query that updates ``monthly_ranking_table``.

    Any title can enter the top ``k``, so running totals are kept for all titles. Each batch increments the
    totals, and only the affected month and age groups are read and re-ranked.
    """
    spark = tables.ratings.sparkSession
    schema = (
        "month_start date, age int, title string, n_ratings bigint, star_sum bigint"
    )
    totals = KeyedTable(
        spark,
        f"{output}/title_totals",
        schema,
        [*_RANKING_KEY, "title"],
        found_by=_RANKING_KEY,
    )
    ranking = monthly_ranking_table(spark, output)

    def process_batch(ratings: DataFrame, change_id: str) -> None:
        ratings_with_month = ratings.withColumn(
            "month_start", trunc(utc_date("rated_at"), "month")
        )
        totals.add(
            title_totals(replace(tables, ratings=ratings_with_month), _RANKING_KEY),
            change_id,
        )
        affected_totals = totals.read(matching=totals.read_change(change_id))
        ranking.upsert(rank_titles(affected_totals, _RANKING_KEY, k), change_id)

    return start_foreach_batch(tables.ratings, output, process_batch, interval)
