"""Join ratings to their movies and users.

A *fact* is a rating that matches both a movie and a user. Rows are not deduplicated: a repeated rating
counts as another view, and a duplicate id in a raw file multiplies its facts.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, lit

from reelwords.functions.genres import split_genres
from reelwords.scaling import lookup_join
from reelwords.sources.tables import load_table

DEMOGRAPHICS = ("gender", "age", "occupation")
FACT_COLUMNS = ("user_id", *DEMOGRAPHICS, "movie_id", "title", "genres", "rating")


@dataclass(frozen=True)
class RatingTables:
    """The three input tables of the rating operators.

    Operators take the tables rather than the joined facts so that they can aggregate the ratings first
    and join the wide movie and user columns to far fewer rows.

    ``genres`` is a ``|``-delimited string. Set ``unique_ids`` to false if the movies or users table may
    contain duplicate ids.
    """

    ratings: DataFrame
    movies: DataFrame
    users: DataFrame
    unique_ids: bool = True

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "RatingTables":
        """Load the ``ratings``, ``movies`` and ``viewers`` tables from ``data_dir``."""
        return cls(
            *(
                load_table(spark, data_dir, name)
                for name in ("ratings", "movies", "viewers")
            )
        )

    def having(self, *columns: str) -> "RatingTables":
        """Drop rows with a null in any of ``columns`` from each table that has the column."""

        def drop_nulls(table: DataFrame) -> DataFrame:
            for name in columns:
                table = (
                    table.filter(isnotnull(name)) if name in table.columns else table
                )
            return table

        return replace(
            self,
            ratings=drop_nulls(self.ratings),
            movies=drop_nulls(self.movies),
            users=drop_nulls(self.users),
        )

    def where_users(self, condition: Column) -> "RatingTables":
        """Keep only the users who meet ``condition``."""
        return replace(self, users=self.users.filter(condition))

    def counted(self, df: DataFrame, weight_col: str = "copies") -> DataFrame:
        """Add a weight column to movie or user rows, collapsing duplicate rows if ids may not be unique.

        Joining the deduplicated rows and multiplying by the weight avoids join fan-out on the ratings
        of a heavily duplicated id.
        """
        if self.unique_ids:
            return df.withColumn(weight_col, lit(1).cast("bigint"))
        return df.groupBy(df.columns).agg(count("*").alias(weight_col))


def join_ratings_with_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner join ratings to movies, adding each movie's ``title`` and ``genres``."""
    rating_rows = ratings.select("user_id", "movie_id", "rating")
    joined = lookup_join(
        rating_rows, movies.select("movie_id", "title", "genres"), "movie_id"
    )
    return joined.select(*rating_rows.columns, "title", "genres")


def build_rating_facts(
    tables: RatingTables, *columns: str, skew_of: DataFrame | None = None
) -> DataFrame:
    """Join the three tables into one row per fact, selecting ``columns`` (``FACT_COLUMNS`` by default).

    If the ratings are expensive to compute, pass their source as ``skew_of`` to detect hot keys on it instead.
    """
    columns = columns or FACT_COLUMNS
    skew_of = tables.ratings if skew_of is None else skew_of

    def prune_columns(table: DataFrame) -> DataFrame:
        return table.select(
            [
                name
                for name in table.columns
                if name in ("user_id", "movie_id", *columns)
            ]
        )

    # Join users first so that titles, the widest values, are not shuffled once per rating.
    with_users = lookup_join(
        prune_columns(tables.ratings),
        prune_columns(tables.users),
        "user_id",
        skew_of=skew_of,
    )
    return lookup_join(
        with_users, prune_columns(tables.movies), "movie_id", skew_of=skew_of
    ).select(*columns)


def weighted_facts(tables: RatingTables) -> DataFrame:
    """Build the facts, representing duplicate movie or user rows as weights instead of repeated rows.

    Each row represents ``n_facts`` facts for each of ``user_copies`` identical user rows. ``genres`` is
    an array, split once per movie.
    """
    weighted_tables = RatingTables(
        tables.ratings,
        tables.counted(
            tables.movies.select(
                "movie_id", "title", split_genres("genres").alias("genres")
            ),
            "n_facts",
        ),
        tables.counted(tables.users.select("user_id", *DEMOGRAPHICS), "user_copies"),
    )
    return build_rating_facts(weighted_tables, *FACT_COLUMNS, "user_copies", "n_facts")
