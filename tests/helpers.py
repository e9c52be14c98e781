"""Helpers for building small test inputs and comparing results."""

import contextlib
import datetime
import io
import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from reelwords.operators.facts import RatingTables
from reelwords.sources.tables import SCHEMAS, create_local_dataframe, table_path


def runs(query, dir_fixture="data_dir"):
    """Mark a test so its ``result`` fixture returns the output of ``query`` on the named data directory fixture."""
    return pytest.mark.runs(query, dir_fixture)


def parse_date(text):
    return datetime.date.fromisoformat(text)


def parse_utc_timestamp(text):
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)


def write_table(directory, name, base_table, extra_rows):
    """Write an Arrow table to Parquet with ``extra_rows`` appended, padding short tuples with nulls."""
    extra_table = pa.Table.from_pylist(
        [dict(zip(base_table.column_names, row)) for row in extra_rows],
        base_table.schema,
    )
    pq.write_table(
        pa.concat_tables([base_table, extra_table]), table_path(str(directory), name)
    )


def table(spark, name, rows):
    """Create a DataFrame with the named table's schema, padding short tuples with nulls."""
    return create_local_dataframe(spark, rows, SCHEMAS[name])


def make_rating_tables(spark, ratings, movies, users, unique_ids=True):
    dfs = (
        table(spark, "ratings", ratings),
        table(spark, "movies", movies),
        table(spark, "viewers", users),
    )
    return RatingTables(*dfs, unique_ids)


def make_vocabulary_df(spark, frequencies):
    return create_local_dataframe(
        spark, frequencies.items(), "word string, freq bigint"
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return list(map(_normalize_value, value)) if isinstance(value, list) else value


def collect_rows(result):
    """Convert a DataFrame, DuckDB relation, Arrow table or iterable of tuples to a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    elif isinstance(result, duckdb.DuckDBPyRelation):
        result = result.to_arrow_table()
    return (
        _normalize_value(result.to_pylist())
        if isinstance(result, pa.Table)
        else list(result)
    )


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return 2, tuple(map(_sort_key, value))
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _values_equal(left, right):
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    mismatches = [pair for pair in zip(actual, expected) if not _values_equal(*pair)]
    assert not mismatches, f"got {mismatches[0][0]}, expected {mismatches[0][1]}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def get_query_plan(df, mode="formatted"):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@contextlib.contextmanager
def settings(spark, overrides):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def count_scanned_rows(df):
    """Execute a DataFrame and count the rows read by its Parquet scans. It must be planned with AQE disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


def read_json_lines(directory):
    """Return the raw lines of all JSON files under a directory."""
    return [
        line
        for file in sorted(directory.rglob("*.json"))
        for line in file.read_text("utf-8").splitlines()
    ]


def get_modification_times(directory):
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }
