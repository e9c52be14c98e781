"""Build the full ratings report from one prepared dataset, checkpointing each section."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import StructType

from reelwords.codes import TRIAL_GENRE, TRIAL_OCCUPATION
from reelwords.concurrency import run_in_parallel
from reelwords.functions.stats import total
from reelwords.jobs.rating_files import RatingFiles
from reelwords.operators.cohorts import is_employed_adult
from reelwords.operators.correlation import compute_correlation_study
from reelwords.operators.facts import DEMOGRAPHICS, weighted_facts
from reelwords.operators.genres import get_most_viewed_genre
from reelwords.operators.rankings import rank_titles, aggregate_rating_totals
from reelwords.sources.datasets import load_dataset, save_dataset
from reelwords.sources.folders import record_or_verify_inputs, exists, qualify_path

REPORT_SCHEMA = "section string, code int, item string, value double"

_USER_COLUMNS = ("user_id", *DEMOGRAPHICS, "user_copies")


def _add_weight(facts: DataFrame) -> DataFrame:
    return facts.withColumn("weight", col("n_facts") * col("user_copies"))


def _count_profiles(facts: DataFrame) -> DataFrame:
    return (
        facts.select(*_USER_COLUMNS).distinct().agg(total("user_copies").alias("value"))
    )


def _count_views(facts: DataFrame) -> DataFrame:
    return (
        _add_weight(facts)
        .filter(is_employed_adult())
        .agg(total("weight").alias("value"))
    )


def _rank_top_movies(facts: DataFrame) -> DataFrame:
    ranking = rank_titles(
        aggregate_rating_totals(_add_weight(facts), ["age", "title"], "weight"), ["age"]
    )
    return ranking.selectExpr("age AS code", "title AS item", "avg_rating AS value")


def _compute_correlation(facts: DataFrame) -> DataFrame:
    exploded_df = facts.withColumn("genre", explode("genres"))
    views = exploded_df.groupBy(*_USER_COLUMNS, "genre").agg(
        F.sum("n_facts").alias("n_views")
    )
    correlations = compute_correlation_study(
        get_most_viewed_genre(views, _USER_COLUMNS),
        [TRIAL_OCCUPATION],
        [TRIAL_GENRE],
        "user_copies",
    )
    return correlations.selectExpr("occupation AS code", "genre AS item", "r AS value")


REPORT_SECTIONS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "profiles": _count_profiles,
    "views": _count_views,
    "top": _rank_top_movies,
    "correlation": _compute_correlation,
}


def write_report(spark: SparkSession, files: RatingFiles, output: str) -> DataFrame:
    """Report the profile count, views by employed adults, top ten movies by age and the trial correlation.

    The inputs are parsed and joined once into ``<output>/prepared``, from which each section is computed and
    written to ``<output>/<section>``. Each directory is committed atomically, so a rerun with the same
    ``output`` computes only what is missing. Rerunning with different input files raises ``ValueError``.
    """
    input_paths = {
        layout.name: qualify_path(spark, path) for path, layout in files.layouts
    }
    record_or_verify_inputs(spark, output, **input_paths, encoding=files.encoding)
    prepared_path = f"{output}/prepared"
    if exists(spark, prepared_path):
        facts = load_dataset(spark, prepared_path)
    else:
        facts = files.save(spark, output, "prepared", weighted_facts)
    schema = StructType.fromDDL(REPORT_SCHEMA)

    def load_or_compute_section(name: str) -> DataFrame:
        path = f"{output}/{name}"
        if exists(spark, path):
            return load_dataset(spark, path, schema)
        return save_dataset(
            REPORT_SECTIONS[name](facts).withColumn("section", lit(name)).to(schema),
            path,
        )

    return reduce(
        DataFrame.unionByName,
        run_in_parallel(spark, load_or_compute_section, REPORT_SECTIONS),
    )
