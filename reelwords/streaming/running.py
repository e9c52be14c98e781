"""Shared streaming utilities: file sources, checkpointed sinks and replaying a table as a stream.

Each job stores its results and checkpoint in one ``output`` folder, and resumes from there on restart.
With a trigger ``interval`` such as ``"5 minutes"`` it keeps running; without one it processes all
available data and stops. All other settings must stay the same for a given ``output``.

Running totals are kept in persisted tables rather than in Spark's state store. They never expire, other jobs can
query them, and each micro-batch reuses the batch operators, including their size checks and salting.
"""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelwords.sources.tables import SCHEMAS

TEXT = "text"


def read_file_stream(
    spark: SparkSession, input_dir: str, table: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream files from ``input_dir`` as Parquet with the schema of ``table``, or as text if it is ``TEXT``.

    Each micro-batch includes all new files, unless ``batch_bytes`` splits a backlog into smaller batches.
    """
    reader = (
        spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        if batch_bytes
        else spark.readStream
    )
    return (
        reader.text(input_dir)
        if table == TEXT
        else reader.schema(SCHEMAS[table]).parquet(input_dir)
    )


def _create_checkpointed_writer(
    stream: DataFrame, output: str, interval: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", f"{output}/checkpoint")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, change_id)`` for each micro-batch.

    An interrupted batch is retried with the same rows and id. ``KeyedTable`` skips ids it has
    already committed, so each batch takes effect exactly once.
    """
    writer = _create_checkpointed_writer(stream, output, interval)
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
    ).start()


def start_append_sink(
    stream: DataFrame,
    output: str,
    interval: str | None = None,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Append the stream to ``<output>/rows`` exactly once, using the metadata log of Spark's file sink."""
    return (
        _create_checkpointed_writer(stream, output, interval)
        .format("parquet")
        .partitionBy(*partition_by)
        .start(f"{output}/rows")
    )


def read_appended_rows(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Read the rows committed by ``start_append_sink``."""
    return spark.read.schema(schema).parquet(f"{output}/rows")


def replay(
    df: DataFrame,
    arrival_column: str,
    deliver: Callable[[DataFrame], None],
    start: Callable[[], StreamingQuery],
    n_deliveries: int = 2,
) -> None:
    """Replay a static table through a streaming job, for example to backfill it.

    The table is split into equal-width ranges of ``arrival_column``, a non-null number, date or timestamp. After
    each range is passed to ``deliver``, the job resumes from its checkpoint and runs until it has caught up.
    """
    arrival = col(arrival_column)
    first, last = df.agg(F.min(arrival), F.max(arrival)).first()
    cutoffs = (
        []
        if first is None
        else [
            first + (last - first) * n // n_deliveries for n in range(1, n_deliveries)
        ]
    )
    cutoff_filters = [lit(False), *(arrival <= cutoff for cutoff in cutoffs), lit(True)]
    for previous_filter, current_filter in pairwise(cutoff_filters):
        deliver(df.filter(current_filter & ~previous_filter))
        start().awaitTermination()
