"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from reelwords.sources.tables import create_local_dataframe, table_path

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' internal columns, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "variant",
    "row",
    "result",
    "count",
    "runs",
    "spans",
    "rank",
    "name",
    "n",
    "a.b",
    "c d",
)


def random_text(seed, n_words):
    """Generate reproducible random words, with different text for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9)))
        for _ in range(n_words)
    )


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text, lang, source)`` tuples, padding short tuples with nulls."""
    return create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def conflicting_columns_preserved(rows):
    return all(
        row[name] == f"own {name}" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def read_table_rows(directory, name):
    return pq.read_table(table_path(directory, name)).to_pylist()


def column_by_doc_id(table, column_name):
    return dict(zip(table["doc_id"].to_pylist(), table[column_name].to_pylist()))
