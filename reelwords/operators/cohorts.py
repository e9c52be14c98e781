"""Viewing metrics by user cohort."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
)

from reelwords.codes import NOT_EMPLOYED_CODES, UNDER_18_AGE_CODE
from reelwords.functions.stats import total
from reelwords.operators.facts import DEMOGRAPHICS, RatingTables, build_rating_facts
from reelwords.scaling import (
    SALT_COLUMN,
    Salting,
    hot_values,
    repartition_by_row_count,
    hint_shuffle_hash,
    lookup_join,
    get_shuffle_partitions,
)

# Sketches of 2^13 registers take 8 KB at most and estimate with a standard error of about 1.2%.
_SKETCH_PRECISION = 13


def is_employed_adult(not_employed: tuple[int, ...] = NOT_EMPLOYED_CODES) -> Column:
    """Return whether ``age`` and ``occupation`` indicate an employed adult, or null if unknown."""
    return (col("age") != UNDER_18_AGE_CODE) & ~col("occupation").isin(*not_employed)


def get_employed_adults(
    tables: RatingTables, not_employed: tuple[int, ...] = NOT_EMPLOYED_CODES
) -> DataFrame:
    """Return the employed adults who have at least one fact row, with their fact count as ``n_views``."""
    views = lookup_join(
        tables.ratings.select("user_id", "movie_id"),
        tables.movies.select("movie_id"),
        "movie_id",
    )
    views_per_user = views.groupBy("user_id").agg(count("*").alias("n_views"))
    cohort = tables.users.filter(is_employed_adult(not_employed))
    return cohort.select("user_id", *DEMOGRAPHICS).join(views_per_user, "user_id")


def employed_adult_views(
    tables: RatingTables, not_employed: tuple[int, ...] = NOT_EMPLOYED_CODES
) -> DataFrame:
    """Return one row with the fact count (``n_views``) and distinct movie count for employed adults."""
    cohort = tables.counted(
        tables.users.filter(is_employed_adult(not_employed)).select("user_id")
    )
    views = lookup_join(tables.ratings.select("user_id", "movie_id"), cohort, "user_id")
    views_per_movie = views.groupBy("movie_id").agg(F.sum("copies").alias("n"))
    matched = views_per_movie.join(
        tables.counted(tables.movies.select("movie_id")), "movie_id"
    )
    return matched.agg(
        total(col("n") * col("copies")).alias("n_views"), count("*").alias("n_movies")
    )


def build_cohort_views_cube(tables: RatingTables) -> DataFrame:
    """Compute exact view, user and movie counts and mean rating for every grouping set of gender, age and occupation.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for gender, 2 for age and 1 for occupation.

    A plain cube with two distinct counts would expand every fact row 24 times. Instead, facts are pre-aggregated
    to one row per user and one per cohort and movie, and only those rows are rolled up. Each user must belong
    to a single cohort so that user counts are additive. Both steps aggregate only after their shuffle, in
    partitions of bounded size, so that no hash table grows with the number of ratings.
    """
    if not tables.unique_ids:
        raise ValueError("the cube needs each user id on one row")
    id_cols = ("user_id", "movie_id")
    n_ratings = tables.ratings.count()
    movies = tables.movies.select("movie_id")
    users = tables.users.select("user_id", *DEMOGRAPHICS)
    hinted_tables = replace(
        tables, movies=hint_shuffle_hash(movies), users=hint_shuffle_hash(users)
    )
    # Explode each fact into two rows, one keyed by user and one by movie.
    exploded_facts = (
        build_rating_facts(hinted_tables, *DEMOGRAPHICS, *id_cols, "rating")
        .withColumn("is_user", explode(lit([True, False])))
        .withColumns(
            {
                "id": expr("if(is_user, user_id, movie_id)"),
                "rating": expr("if(is_user, rating, NULL)"),
            }
        )
    )
    hot_keys = tuple(
        value for name in id_cols for value in hot_values(tables.ratings, name)
    )
    salted = Salting(
        "id", hot_keys, get_shuffle_partitions(exploded_facts.sparkSession)
    ).split(exploded_facts)
    group_cols = (*DEMOGRAPHICS, "is_user", "id")
    partials = (
        repartition_by_row_count(salted, n_ratings, "id", SALT_COLUMN)
        .groupBy(*group_cols, SALT_COLUMN)
        .agg(
            count_if("is_user").alias("views"),
            F.sum("rating").alias("stars"),
            count("rating").alias("rated"),
        )
    )
    repartitioned = repartition_by_row_count(partials, n_ratings, "id")
    grouping_sets = repartitioned.withColumn(
        "rolled_up", explode(lit(list(range(8))))
    ).withColumns(
        {
            name: expr(f"if(rolled_up & {bit} = 0, {name}, NULL)")
            for name, bit in zip(DEMOGRAPHICS, (4, 2, 1))
        }
    )
    merged = grouping_sets.groupBy("rolled_up", *group_cols).agg(
        *(F.sum(name).alias(name) for name in ("views", "stars", "rated"))
    )
    return merged.groupBy("rolled_up", *DEMOGRAPHICS).agg(
        F.sum("views").alias("n_views"),
        count_if("is_user").alias("n_users"),
        count_if(~col("is_user")).alias("n_movies"),
        try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
    )


def build_cohort_sketches(tables: RatingTables) -> DataFrame:
    """Compute ``n_views`` and HyperLogLog sketches of ``users`` and ``movies`` per age and occupation."""
    facts = build_rating_facts(
        tables.having("age", "occupation"), "age", "occupation", "user_id", "movie_id"
    )
    return facts.groupBy("age", "occupation").agg(
        count("*").alias("n_views"),
        hll_sketch_agg("user_id", _SKETCH_PRECISION).alias("users"),
        hll_sketch_agg("movie_id", _SKETCH_PRECISION).alias("movies"),
    )


def estimate_cohort_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and movies per cohort, plus subtotals per age with a null ``occupation``.

    ``sketches`` may hold several rows per cohort, such as one per ingested batch; these are merged.
    """
    return sketches.groupingSets(
        [("age", "occupation"), ("age",)], "age", "occupation"
    ).agg(
        F.sum("n_views").alias("n_views"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        hll_sketch_estimate(hll_union_agg("movies")).alias("approx_movies"),
    )
