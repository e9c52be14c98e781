"""Validate the three raw text files before data preparation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, min_by

from reelwords.concurrency import run_in_parallel
from reelwords.jobs.rating_files import RatingFiles
from reelwords.operators.audit import validate_lines
from reelwords.sources.datasets import load_dataset
from reelwords.sources.delimited import MalformedLineError
from reelwords.sources.folders import ScratchSpace, publishing
from reelwords.sources.numbered_lines import read_numbered_lines

ACCEPTED = "accepted"


def get_accepted_files(output: str) -> RatingFiles:
    """Return the three validated inputs written by ``validate_files``, for use in any raw-file job."""
    return RatingFiles(
        *(f"{output}/{ACCEPTED}/{name}" for name in ("ratings", "movies", "users"))
    )


def _summarize_outcomes(lines: DataFrame) -> DataFrame:
    return lines.groupBy(
        "file_name", coalesce("reason", lit(ACCEPTED)).alias("outcome")
    ).agg(
        count("*").alias("n_lines"),
        F.min("line_no").alias("first_line_no"),
        min_by("line", "line_no").alias("first_line"),
    )


def validate_files(spark: SparkSession, files: RatingFiles, output: str) -> DataFrame:
    """Split the input into valid and rejected lines, and return a summary of all validation outcomes.

    ``<output>/accepted`` contains each file's valid lines unchanged, as unordered UTF-8 text. ``<output>/report``
    contains each rejected line with its ``file_name``, ``line_no`` and ``reason``; see ``validate_lines``.
    ``<output>/account`` contains ``n_lines`` and the first line per file and ``outcome``. The output is committed
    atomically. If ``files.strict`` is set, any rejected line raises ``MalformedLineError`` after the commit.
    """
    with publishing(spark, output) as staging_dir, ScratchSpace() as scratch:
        paths = [path for path, _ in files.layouts]
        numbered_dfs = run_in_parallel(
            spark,
            lambda path: read_numbered_lines(spark, path, scratch, files.encoding),
            paths,
        )
        lines = scratch.store(
            validate_lines(*numbered_dfs).withColumnRenamed("line_id", "line_no")
        )
        valid_df = lines.filter(isnull("reason"))
        for path, layout in get_accepted_files(staging_dir).layouts:
            valid_df.filter(col("file_name") == layout.name).select("line").write.text(
                path
            )
        lines.filter(isnotnull("reason")).write.parquet(f"{staging_dir}/report")
        _summarize_outcomes(lines).write.parquet(f"{staging_dir}/account")
    if files.strict and (
        invalid_row := load_dataset(spark, f"{output}/report").first()
    ):
        raise MalformedLineError(
            f"{invalid_row.reason} in line {invalid_row.line_no} of {invalid_row.file_name}: {invalid_row.line!r}"
        )
    return load_dataset(spark, f"{output}/account")
