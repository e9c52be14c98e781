"""Save and load results as Parquet or JSON Lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelwords.sources.folders import publishing


def save_dataset(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet, preserving all types including nested ones, and return the reloaded data.

    The output directory appears only once the write is complete. Raises ``FileExistsError`` if ``path`` exists.
    ``options`` are passed to the Parquet writer.
    """
    with publishing(df.sparkSession, path) as staging_path:
        df.write.options(**(options or {})).parquet(staging_path)
    return load_dataset(df.sparkSession, path, df.schema)


def load_dataset(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Load a dataset written by ``save_dataset``. If ``schema`` is omitted, it is inferred from the files."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def save_text(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines and return the reloaded data.

    The output directory appears only once the write is complete. Raises ``FileExistsError`` if ``path`` exists.
    """
    with publishing(df.sparkSession, path) as staging_path:
        df.write.json(staging_path, ignoreNullFields=False)
    return load_text(df.sparkSession, path, df.schema)


def load_text(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Load JSON Lines written by ``save_text``. A malformed record fails the read."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def export_lines(lines_df: DataFrame, path: str) -> str:
    """Write the ``line`` column to a directory of plain text files and return ``path``."""
    lines_df.select("line").write.text(path)
    return path
