"""Pearson correlations, mostly between binary user attributes.

The correlation of two indicators can be derived from four counts, so a full matrix needs only one
contingency table instead of a join and several passes for each pair.
"""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count_distinct,
    count_if,
    covar_pop,
    explode,
    get,
    isnotnull,
    lit,
    pandas_udf,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from reelwords.codes import STUDY_GENRES, STUDY_OCCUPATIONS
from reelwords.functions.genres import most_frequent_genre
from reelwords.functions.stats import phi_coefficient
from reelwords.operators.facts import RatingTables, build_rating_facts
from reelwords.operators.genres import compute_favourite_genres
from reelwords.scaling import lookup_join, get_shuffle_partitions
from reelwords.sources.folders import materialize

STUDY_COUNT_COLUMNS = ("n", "n_occupation", "n_genre", "n_both")


def pearson(
    df: DataFrame, x: str = "x", y: str = "y", by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n`` and the correlation ``r`` of two boolean or numeric columns where both are non-null.

    ``r`` is null if a column is constant, a case in which Spark's built-in ``corr`` fails in ANSI mode.
    """
    both_not_null = isnotnull(x) & isnotnull(y)
    x_col, y_col = (when(both_not_null, col(name).cast("double")) for name in (x, y))
    r = try_divide(covar_pop(x_col, y_col), sqrt(var_pop(x_col) * var_pop(y_col)))
    return df.groupBy(*by).agg(count_if(both_not_null).alias("n"), r.alias("r"))


def correlate_flags(
    df: DataFrame, x: str = "x", y: str = "y", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Pearson correlation of two boolean columns from the exact counts ``n, n_x, n_y, n_both``."""
    x_col, y_col = col(x), col(y)
    counts = df.groupBy(*by).agg(
        count_if(x_col.isNotNull() & y_col.isNotNull()).alias("n"),
        count_if(x_col & y_col.isNotNull()).alias("n_x"),
        count_if(x_col.isNotNull() & y_col).alias("n_y"),
        count_if(x_col & y_col).alias("n_both"),
    )
    return counts.withColumn("r", phi_coefficient("n", "n_x", "n_y", "n_both"))


def build_user_population(tables: RatingTables) -> DataFrame:
    """Build a study population with one row per user: ``user_id, occupation`` and favourite ``genre``."""
    return compute_favourite_genres(tables.having("occupation"), "occupation").select(
        "user_id", "occupation", "genre"
    )


def build_rating_population(tables: RatingTables) -> DataFrame:
    """Build a study population with one row per fact, using the movie's most frequent ``genre``."""
    movies = tables.movies.select(
        "movie_id", most_frequent_genre("genres").alias("genre")
    )
    filtered_tables = replace(tables, movies=movies).having("occupation", "genre")
    return build_rating_facts(filtered_tables, "user_id", "occupation", "genre")


def build_indicator_pairs(
    population: DataFrame, occupation: int, genre: str
) -> DataFrame:
    """Flag whether each population row matches the given occupation (``x``) and genre (``y``)."""
    return population.select(
        "user_id",
        (col("occupation") == occupation).alias("x"),
        (col("genre") == genre).alias("y"),
    )


def compute_study_counts(
    population: DataFrame,
    occupations: Sequence[int],
    genres: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute ``STUDY_COUNT_COLUMNS`` for every listed occupation and genre, even if the population is empty.

    Rows are weighted by ``weight_col`` if given. The counts are additive across populations.
    """
    # Unlisted values are grouped under null, so the number of cells is bounded by the two lists, not the data.
    cells = population.groupBy(
        when(col("occupation").isin(*occupations), col("occupation")).alias(
            "occupation"
        ),
        when(col("genre").isin(*genres), col("genre")).alias("genre"),
    ).agg((F.sum(weight_col) if weight_col else F.count("*")).alias("members"))
    pairs = (
        cells.agg(collect_list(struct("occupation", "genre", "members")).alias("cells"))
        .withColumn("occupation", explode(lit(list(occupations))))
        .withColumn("genre", explode(lit(list(genres))))
    )

    def count_members(*match_columns: str) -> Column:
        def add_cell_count(acc: Column, cell: Column) -> Column:
            count = cell["members"]
            for name in match_columns:
                count = when(cell[name] == col(name), count).otherwise(0)
            return acc + count

        return aggregate("cells", lit(0).cast("bigint"), add_cell_count)

    counts = (
        count_members(),
        count_members("occupation"),
        count_members("genre"),
        count_members("occupation", "genre"),
    )
    return pairs.withColumns(dict(zip(STUDY_COUNT_COLUMNS, counts))).drop("cells")


def compute_correlation_study(
    population: DataFrame,
    occupations: Sequence[int] = STUDY_OCCUPATIONS,
    genres: Sequence[str] = STUDY_GENRES,
    weight_col: str | None = None,
) -> DataFrame:
    """Correlate each listed occupation with each listed favourite genre over the whole population."""
    return compute_study_counts(population, occupations, genres, weight_col).withColumn(
        "r", phi_coefficient(*STUDY_COUNT_COLUMNS)
    )


def compute_correlation_matrix(
    population: DataFrame, by: str = "occupation", within: Sequence[str] = ()
) -> DataFrame:
    """Correlate every value of ``by`` with every observed ``genre``, including pairs that never co-occur.

    Returns ``n``, ``n_<by>``, ``n_genre``, ``n_both`` and ``r``. ``within`` lists the columns that
    partition the rows into separate populations.
    """
    group_count_col = f"n_{by}"
    cells = materialize(
        population.groupBy(*within, by, "genre").agg(F.count("*").alias("n_both"))
    )

    # The result is a full cross product. Build it per genre hash bucket so that neither side has to be small.
    n_buckets = get_shuffle_partitions(population.sparkSession)
    bucket_key = [*within, "stripe"]
    genre_totals = (
        cells.groupBy(*within, "genre")
        .agg(F.sum("n_both").alias("n_genre"))
        .withColumn("stripe", pmod(F.hash("genre"), lit(n_buckets)))
    )
    group_totals = (
        cells.groupBy(*within, by)
        .agg(F.sum("n_both").alias(group_count_col))
        .withColumn("stripe", explode(sequence(lit(0), lit(n_buckets - 1))))
        .withColumn("n", F.sum(group_count_col).over(Window.partitionBy(*bucket_key)))
    )
    all_pairs = (
        group_totals.join(genre_totals, bucket_key)
        .join(cells, [*within, by, "genre"], "left")
        .fillna(0, ["n_both"])
    )
    count_columns = ("n", group_count_col, "n_genre", "n_both")
    return all_pairs.select(
        *within, by, "genre", *count_columns, phi_coefficient(*count_columns).alias("r")
    )


def compute_demographic_correlations(
    tables: RatingTables, attributes: Sequence[str] = ("age", "gender")
) -> DataFrame:
    """Run ``compute_correlation_matrix`` for several user ``attributes`` at once, casting their values to strings."""
    favourites = compute_favourite_genres(tables, *attributes)
    population = favourites.withColumns(
        {name: col(name).cast("string") for name in attributes}
    ).unpivot("genre", list(attributes), "attribute", "group_value")
    matrix = compute_correlation_matrix(
        population.dropna(), "group_value", within=["attribute"]
    )
    return matrix.select("attribute", "group_value", "genre", "n", "n_both", "r")


def compute_occupation_movie_correlation(tables: RatingTables) -> DataFrame:
    """Correlate having an occupation with having seen a movie, for pairs observed for at least one user."""
    user_movies = materialize(
        build_rating_facts(
            tables.having("occupation"), "user_id", "occupation", "movie_id"
        ).distinct()
    )
    occupation_totals = materialize(
        user_movies.groupBy("occupation").agg(
            count_distinct("user_id").alias("n_occupation")
        )
    )
    cells = (
        user_movies.groupBy("occupation", "movie_id")
        .agg(F.count("*").alias("n_both"))
        .withColumn("n_movie", F.sum("n_both").over(Window.partitionBy("movie_id")))
    )
    count_columns = ("n_occupation", "n_movie", "n_both")
    return (
        lookup_join(cells, occupation_totals, "occupation", skew_of=tables.users)
        .withColumn("n", occupation_totals.select(F.sum("n_occupation")).scalar())
        .select(
            "occupation",
            "movie_id",
            *count_columns,
            phi_coefficient("n", *count_columns).alias("r"),
        )
    )


def _bootstrap_correlations(
    counts: Sequence[int], n_resamples: int, seed: int
) -> np.ndarray:
    n, n_x, n_y, n_both = counts
    cells = np.array([n_both, n_x - n_both, n_y - n_both, n - n_x - n_y + n_both])
    samples = np.random.default_rng([seed, *counts]).multinomial(
        n, cells / n, size=n_resamples
    )
    both, only_x, only_y, neither = samples.T.astype(np.float64)
    marginal_product = (
        (both + only_x) * (only_y + neither) * (both + only_y) * (only_x + neither)
    )
    return (both * neither - only_x * only_y)[marginal_product > 0] / np.sqrt(
        marginal_product[marginal_product > 0]
    )


def add_confidence_intervals(
    study: DataFrame,
    confidence_level: float = 0.95,
    n_resamples: int = 10_000,
    min_support: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Add bootstrap confidence bounds ``r_low`` and ``r_high`` to the output of ``compute_correlation_study``.

    Resampling the population with replacement only changes the four cell counts, which are multinomial.
    Sampling them directly gives the same bootstrap at a cost that is independent of the data size.
    The bounds are null where ``r`` is null or ``n_both`` is below ``min_support``.
    """
    quantiles = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]

    @pandas_udf("array<double>")
    def compute_bounds(counts: pd.Series) -> pd.Series:
        return counts.map(
            lambda row: np.quantile(
                _bootstrap_correlations(row, n_resamples, seed), quantiles
            ),
            na_action="ignore",
        )

    can_bootstrap = isnotnull("r") & (col("n_both") >= min_support)
    with_bounds = study.withColumn(
        "bounds", compute_bounds(when(can_bootstrap, array(*STUDY_COUNT_COLUMNS)))
    )
    return with_bounds.withColumns(
        {"r_low": get("bounds", 0), "r_high": get("bounds", 1)}
    ).drop("bounds")
