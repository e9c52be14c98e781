"""Data quality checks for the rating data."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    forall,
    inline,
    isnull,
    lit,
    lower,
    regexp_replace,
    split,
    struct,
    trim,
    when,
)

from reelwords.codes import (
    AGE_CODES,
    GENDERS,
    GENRES,
    MAX_RATING,
    MIN_RATING,
    OCCUPATION_CODES,
)
from reelwords.functions.stats import total
from reelwords.operators.facts import RatingTables
from reelwords.scaling import lookup_join
from reelwords.sources.delimited import (
    MOVIES_LAYOUT,
    RATINGS_LAYOUT,
    USERS_LAYOUT,
    FileLayout,
    parse_lines,
)
from reelwords.sources.folders import materialize

MIN_RATINGS_PER_USER = 20


def validate_lines(
    rating_lines: DataFrame, movie_lines: DataFrame, user_lines: DataFrame
) -> DataFrame:
    """Validate the three raw files and return ``file_name, line_id, line, reason`` for every line.

    ``reason`` is the first failure among ``field_count``, ``not_integer``, ``repeated_id`` (the id appears
    on an earlier valid line), ``unknown_movie`` and ``unknown_user``, or null if the line is valid.
    """

    def build_report(
        lines: DataFrame, layout: FileLayout, fallback_reason: Column
    ) -> DataFrame:
        reason = coalesce("reason", fallback_reason).alias("reason")
        return lines.select(
            lit(layout.name).alias("file_name"), "line_id", "line", reason
        )

    parsed = parse_lines(rating_lines, RATINGS_LAYOUT).select(
        "line_id", "line", "reason", "user_id", "movie_id"
    )
    ratings, reports = parsed, []
    for raw_lines, layout, key in (
        (movie_lines, MOVIES_LAYOUT, "movie_id"),
        (user_lines, USERS_LAYOUT, "user_id"),
    ):
        lines = parse_lines(raw_lines, layout).select("line_id", "line", "reason", key)
        first_line_col = f"first_{layout.name}_line"
        valid_ids = (
            lines.filter(isnull("reason"))
            .groupBy(key)
            .agg(F.min("line_id").alias(first_line_col))
        )
        duplicate_reason = when(col("line_id") > col(first_line_col), "repeated_id")
        reports.append(
            build_report(
                lookup_join(lines, valid_ids, key, "left"), layout, duplicate_reason
            )
        )
        ratings = lookup_join(ratings, valid_ids, key, "left", skew_of=parsed)

    orphan_reason = when(isnull("first_movies_line"), "unknown_movie").when(
        isnull("first_users_line"), "unknown_user"
    )
    return reduce(
        DataFrame.unionByName,
        reports,
        build_report(ratings, RATINGS_LAYOUT, orphan_reason),
    )


def find_invalid_lines(
    rating_lines: DataFrame, movie_lines: DataFrame, user_lines: DataFrame
) -> DataFrame:
    """Return the ``validate_lines`` rows for lines that data preparation would reject, drop or duplicate."""
    return validate_lines(rating_lines, movie_lines, user_lines).dropna(subset="reason")


def _build_check_report(df: DataFrame, **checks: tuple[Column, Column]) -> DataFrame:
    """Build one report row per check from its pair of aggregates: rows checked and rows failed."""
    results = [
        struct(
            lit(name).alias("check_name"),
            n_rows.alias("n_rows"),
            n_failed.alias("n_failed"),
        )
        for name, (n_rows, n_failed) in checks.items()
    ]
    return df.agg(array(results).alias("results")).select(inline("results"))


def _count_failures(condition: Column) -> Column:
    return count("*") - count_if(condition)


def audit_integrity(tables: RatingTables) -> DataFrame:
    """Count violations of each documented constraint on the three tables: ``check_name, n_rows, n_failed``."""
    n_rows, n = count("*"), col("n")
    ratings = tables.ratings

    pair_counts = ratings.groupBy("user_id", "movie_id").agg(
        n_rows.alias("n"),
        _count_failures(col("rating").between(MIN_RATING, MAX_RATING)).alias("n_bad"),
    )
    rating_checks = _build_check_report(
        pair_counts,
        bad_rating=(total(n), total("n_bad")),
        repeated_pair=(total(n), total(n - 1)),
    )

    def count_ratings_by_key(dimension: DataFrame, key: str) -> DataFrame:
        """Count the ratings for each id that appears in the ratings or in ``dimension``."""
        dimension_keys = dimension.select(key, lit(True).alias("listed"))
        return (
            ratings.groupBy(key)
            .agg(n_rows.alias("n"))
            .join(dimension_keys, key, "full")
            .fillna({"n": 0, "listed": False})
        )

    in_dimension = col("listed")
    orphan_check = (total(n), total(when(~in_dimension, n)))
    movie_id_checks = _build_check_report(
        count_ratings_by_key(tables.movies, "movie_id"),
        unknown_movie=orphan_check,
        unrated_movie=(count_if(in_dimension), count_if(n == 0)),
    )
    user_id_checks = _build_check_report(
        count_ratings_by_key(tables.users, "user_id"),
        unknown_user=orphan_check,
        few_ratings=(
            count_if(in_dimension),
            count_if(in_dimension & (n < MIN_RATINGS_PER_USER)),
        ),
    )
    movie_checks = _build_check_report(
        tables.movies,
        bad_title=(n_rows, _count_failures(col("title").rlike(r"\([0-9]{4}\)\z"))),
        bad_genres=(
            n_rows,
            _count_failures(
                forall(split("genres", r"\|"), lambda genre: genre.isin(*GENRES))
            ),
        ),
    )
    user_checks = _build_check_report(
        tables.users,
        bad_gender=(n_rows, _count_failures(col("gender").isin(*GENDERS))),
        bad_age=(n_rows, _count_failures(col("age").isin(*AGE_CODES))),
        bad_occupation=(
            n_rows,
            _count_failures(col("occupation").isin(*OCCUPATION_CODES)),
        ),
    )
    return reduce(
        DataFrame.unionByName,
        [rating_checks, movie_id_checks, user_id_checks, movie_checks, user_checks],
    )


def find_duplicate_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find movies whose titles differ only in case or spacing, with rating counts per movie and per group.

    ``canonical_id`` is the lowest movie id in each group of duplicates.
    """
    normalized_title = regexp_replace(trim(lower("title")), " +", " ").alias("spelling")
    titles = movies.select("movie_id", normalized_title).filter(col("spelling") != "")
    groups = titles.groupBy("spelling").agg(
        F.min("movie_id").alias("canonical_id"), count("*").alias("n_entries")
    )
    duplicates = lookup_join(
        titles, groups.filter(col("n_entries") > 1), "spelling"
    ).drop("spelling")

    rating_counts = ratings.groupBy("movie_id").agg(count("*").alias("n_ratings"))
    entries = materialize(
        duplicates.join(rating_counts, "movie_id", "left").fillna(0, ["n_ratings"])
    )
    totals = entries.groupBy("canonical_id").agg(
        F.sum("n_ratings").alias("group_ratings")
    )
    return lookup_join(entries, totals, "canonical_id").select(
        *entries.columns, "group_ratings"
    )
