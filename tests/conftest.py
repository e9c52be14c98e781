import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from reelwords.session import build_session
from reelwords.sources.tables import SCHEMAS, table_path
from tests.helpers import write_table
from tests.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "reelwords-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            # The suite runs many tiny jobs, so favor fast compilation and small memory pages over peak throughput.
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to simulate production-sized tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def medium_dir():
    """Path to a dataset large enough to measure the accuracy of models and estimates."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Path to a copy of the smallest dataset with hand-written edge-case rows appended."""
    source_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"
    output_dir = tmp_path_factory.mktemp("tables")
    for name in SCHEMAS:
        write_table(
            output_dir,
            name,
            pq.read_table(table_path(str(source_dir), name)),
            EDGE_CASE_ROWS[name],
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def finished_queries(request, spark, data_dir, medium_dir):
    """Run the selected tests' queries concurrently, since each is mostly idle on small tables."""
    data_dirs = {"data_dir": data_dir, "medium_dir": medium_dir}
    query_specs = dict.fromkeys(
        mark.args
        for item in request.session.items
        for mark in item.iter_markers("runs")
    )

    def run_query(query, dir_fixture):
        return query(spark, data_dirs[dir_fixture]).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {spec: pool.submit(run_query, *spec) for spec in query_specs}


@pytest.fixture
def result(request, finished_queries):
    """The result of the query in the test's ``runs`` marker, as an Arrow table."""
    return finished_queries[request.node.get_closest_marker("runs").args].result()


def _connect_duckdb(directory):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(directory, name)}'"
            )
        yield connection


@pytest.fixture(scope="session")
def database(data_dir):
    """An in-process DuckDB connection with a view for each table in ``data_dir``."""
    yield from _connect_duckdb(data_dir)


@pytest.fixture(scope="session")
def medium_database(medium_dir):
    """An in-process DuckDB connection with a view for each table in ``medium_dir``."""
    yield from _connect_duckdb(medium_dir)
