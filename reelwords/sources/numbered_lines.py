"""Read text files as DataFrames of numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id, xxhash64

from reelwords.scaling import lookup_join
from reelwords.sources.delimited import decode_line
from reelwords.sources.folders import ScratchSpace
from reelwords.sources.tables import create_local_dataframe


def read_numbered_lines(
    spark: SparkSession, path: str, scratch: ScratchSpace, encoding: str = "UTF-8"
) -> DataFrame:
    """Read each ``line`` with a 1-based ``line_id``. Numbering continues across a folder's files in name order.

    Each task numbers the lines in its own input splits. Only per-split statistics are collected to compute the
    offsets, so the lines are never sorted or sent to the driver.
    """
    split_columns = ("_metadata.file_path", "_metadata.file_block_start")
    lines = scratch.store(
        spark.read.text(path).select(
            *split_columns,
            xxhash64(*split_columns).alias("split"),
            monotonically_increasing_id().alias("serial"),
            decode_line(encoding),
        )
    )
    split_stats = lines.groupBy("file_path", "file_block_start", "split").agg(
        F.min("serial"), count("*")
    )
    offsets, n_preceding_lines = [], 0
    for _, _, split_id, first_serial, n_lines in sorted(split_stats.collect()):
        offsets.append((split_id, n_preceding_lines + 1 - first_serial))
        n_preceding_lines += n_lines
    offsets_df = create_local_dataframe(spark, offsets, "split bigint, shift bigint")
    lines_with_offsets = lookup_join(
        lines.select("split", "serial", "line"), offsets_df, "split"
    )
    return lines_with_offsets.selectExpr("serial + shift AS line_id", "line")
