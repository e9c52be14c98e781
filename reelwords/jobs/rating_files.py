"""Jobs that read the raw ratings, movies and users files.

Each job takes the input files and an ``output`` directory, quarantines malformed lines in
``<output>/quarantine``, writes its result to a sibling directory and returns the reloaded result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from reelwords.codes import STUDY_GENRES, STUDY_OCCUPATIONS
from reelwords.operators.cohorts import employed_adult_views
from reelwords.operators.correlation import (
    compute_correlation_study,
    build_user_population,
)
from reelwords.operators.facts import RatingTables
from reelwords.operators.profiles import USER_COLUMNS, nest_profiles
from reelwords.operators.rankings import collect_top_movie_lists, top_movies
from reelwords.sources.datasets import save_dataset
from reelwords.sources.delimited import (
    MOVIES_LAYOUT,
    RATINGS_LAYOUT,
    USERS_LAYOUT,
    FileLayout,
    read_delimited,
)
from reelwords.sources.folders import ScratchSpace, raise_if_exists


@dataclass(frozen=True)
class RatingFiles:
    """Paths of the three text inputs; each may be a file, a directory or a glob.

    With ``strict``, any malformed line fails the job after it has been quarantined.
    """

    ratings: str
    movies: str
    users: str
    strict: bool = False
    encoding: str = "UTF-8"

    @property
    def layouts(self) -> tuple[tuple[str, FileLayout], ...]:
        """The ``(path, layout)`` pair for each input."""
        return (
            (self.ratings, RATINGS_LAYOUT),
            (self.movies, MOVIES_LAYOUT),
            (self.users, USERS_LAYOUT),
        )

    def save(
        self,
        spark: SparkSession,
        output: str,
        dataset_name: str,
        transform: Callable[[RatingTables], DataFrame],
    ) -> DataFrame:
        """Apply ``transform`` to the valid records, write the result to ``<output>/<dataset_name>`` and reload it.

        Fails fast if the target directory exists. The parsed inputs are released after the write.
        """
        path = f"{output}/{dataset_name}"
        raise_if_exists(spark, path)
        with ScratchSpace() as scratch:
            quarantine_path = f"{output}/quarantine"
            tables = read_delimited(
                spark,
                self.layouts,
                quarantine_path,
                self.strict,
                self.encoding,
                scratch.store,
            )
            return save_dataset(
                transform(RatingTables(*tables, unique_ids=False)), path
            )


def prepare_profiles(spark: SparkSession, files: RatingFiles, output: str) -> DataFrame:
    """Write a nested profile for each user to ``<output>/profiles``, splitting very large profiles into parts.

    Identical user records are deduplicated, with their count in ``user_copies``.
    """

    def build_profiles(tables: RatingTables) -> DataFrame:
        deduplicated_users = tables.counted(
            tables.users.select(*USER_COLUMNS), "user_copies"
        )
        return nest_profiles(replace(tables, users=deduplicated_users), "user_copies")

    return files.save(spark, output, "profiles", build_profiles)


def count_employed_adult_views(
    spark: SparkSession, files: RatingFiles, output: str
) -> DataFrame:
    """Write the number of movie views by employed adults to ``<output>/views``."""
    return files.save(spark, output, "views", employed_adult_views)


def list_top_movies(
    spark: SparkSession, files: RatingFiles, output: str, by: str = "age", k: int = 10
) -> DataFrame:
    """Write each group's ``k`` top-rated titles to ``<output>/top_movies`` and return them sorted by group."""
    top_movies_df = files.save(
        spark,
        output,
        "top_movies",
        lambda tables: collect_top_movie_lists(top_movies(tables, by, k), by),
    )
    return top_movies_df.orderBy(by)


def study_correlations(
    spark: SparkSession,
    files: RatingFiles,
    output: str,
    occupations: Sequence[int] = STUDY_OCCUPATIONS,
    genres: Sequence[str] = STUDY_GENRES,
) -> DataFrame:
    """Write the correlation between each occupation and each favourite genre to ``<output>/correlations``."""
    return files.save(
        spark,
        output,
        "correlations",
        lambda tables: compute_correlation_study(
            build_user_population(tables), occupations, genres
        ),
    )
