"""Schemas and readers for the Parquet tables used by the built-in queries."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_LINE_SCHEMA = "line_id bigint, line string"

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating int, rated_at timestamp, delivered_on date",
    "movies": "movie_id bigint, title string, genres string",
    "viewers": "user_id bigint, gender string, age int, occupation int, zip string",
    "rating_lines": _LINE_SCHEMA,
    "movie_lines": _LINE_SCHEMA,
    "user_lines": _LINE_SCHEMA,
    "flag_pairs": "study_id bigint, x boolean, y boolean",
    "article_pages": "page_id bigint, url string, fetched_at timestamp, html string",
    "pages": "page_id bigint, url string, html string",
    "documents": "doc_id bigint, text string, lang string, source string",
    "word_list": "word_id bigint, heading string, word string",
    "word_lines": _LINE_SCHEMA,
    "word_pairs": "pair_id bigint, word_a string, word_b string",
    "start_centers": "cluster_id bigint, center string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``; it may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet from ``path`` using the schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name), name)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small set of driver-side rows, such as cluster centres.

    Converting through Arrow produces a local relation, whose size is known to the optimizer and which
    can be read without a Python worker.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
