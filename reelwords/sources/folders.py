"""Utilities for the cluster's shared file system: directory listing, atomic writes and scratch space."""

import json
import logging
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Parquet options that keep row groups small even when a single row is several megabytes.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and the fully qualified ``Path`` for ``path``."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def get_default_scheme(spark: SparkSession) -> str:
    """Return the URI scheme of the default file system, such as ``hdfs``."""
    return _resolve_hadoop_path(spark, "/")[1].toUri().getScheme()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified absolute path, including its scheme."""
    return _resolve_hadoop_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def raise_if_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists. Outputs are never overwritten."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists and will not be overwritten")


def entries(spark: SparkSession, path: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark treats as hidden, or ``[]`` if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified URI, which resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return hadoop_path.toUri().toASCIIString()


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that is atomically renamed to ``path`` when the block succeeds.

    ``path`` exists only once it is complete, so a restarted job can distinguish committed outputs from
    partial ones. A staging path left by a killed process keeps its hidden name and is ignored.
    """
    raise_if_exists(spark, path)
    fs, target = _resolve_hadoop_path(spark, path)
    staging_path = (
        f"{target.getParent().toString()}/_draft-{target.getName()}-{uuid.uuid4().hex}"
    )
    _, staging = _resolve_hadoop_path(spark, staging_path)
    try:
        yield staging_path
        raise_if_exists(spark, path)
        if not fs.rename(staging, target):
            raise OSError(f"could not rename {staging_path} to {path}")
    except BaseException:
        fs.delete(staging, True)
        raise
    logger.info("wrote %s", path)


def write_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically."""
    with publishing(spark, path) as staging_path:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode("utf-8"))


def record_or_verify_inputs(spark: SparkSession, folder: str, **inputs: object) -> None:
    """Record a resumable job's inputs in ``folder``, or validate them against those already recorded.

    A mismatch raises ``ValueError``, since resuming would mix results from different inputs.
    """
    path = f"{folder}/_inputs"
    inputs_json = json.dumps(inputs)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        write_file_atomically(spark, path, inputs_json)
        return
    with closing(fs.open(hadoop_path)) as stream:
        recorded = json.loads(stream.readAllBytes())
    if mismatched := [
        name
        for name, value in json.loads(inputs_json).items()
        if recorded.get(name) != value
    ]:
        raise ValueError(
            f"{folder} holds a run with other {' and '.join(mismatched)}; use a new folder"
        )


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a local session falls back on a temporary folder; on a cluster the executors could not see it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not root and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        if not root:
            fs, hadoop_path = _resolve_hadoop_path(
                spark, root := f"file://{tempfile.mkdtemp(prefix='reelwords-')}"
            )
            fs.deleteOnExit(hadoop_path)
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application exits."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` and truncate its lineage with a reliable checkpoint, which survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files when it finishes instead of at the next garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def _materialize(
    df: DataFrame, folder: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    with _shuffle_file_cleanup(df.sparkSession):
        df.write.options(**(options or {})).parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def materialize(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but writes Parquet, so downstream plans get accurate size statistics and pruning.

    The table is kept until the application exits. Use ``ScratchSpace`` for shorter-lived tables.
    """
    return _materialize(df, make_scratch_folder(df.sparkSession, "table"))


class ScratchSpace(AbstractContextManager):
    """Context manager that tracks a computation's intermediate tables and deletes any that remain on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def store(
        self, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialize ``df`` and keep it until it is released. ``options`` are passed to the Parquet writer."""
        folder = make_scratch_folder(df.sparkSession, "table")
        table = _materialize(df, folder, options)
        self._folders[table] = folder
        return table

    def replace(self, df: DataFrame) -> DataFrame:
        """Store ``df`` as the next iteration's state, then release all previous tables."""
        previous_tables = list(self._folders)
        table = self.store(df)
        self.release(*previous_tables)
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. They must not be read afterwards."""
        for table in tables:
            fs, hadoop_path = _resolve_hadoop_path(
                table.sparkSession, self._folders.pop(table)
            )
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` for the duration of a ``with`` block."""
    with ScratchSpace() as scratch:
        yield scratch.store(df)
