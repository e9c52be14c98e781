"""Assign a stream of ``word_id, word`` rows to clusters, using fixed centres or online k-means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from reelwords.functions.distance import Distance
from reelwords.models.word_kmeans import update_centers
from reelwords.operators.centroids import LETTER_KEYS, letter_counts
from reelwords.operators.clusters import Centers, assign_clusters
from reelwords.sources.datasets import load_dataset, save_dataset
from reelwords.sources.folders import exists, make_folder
from reelwords.sources.keyed_table import KeyedTable
from reelwords.streaming.running import (
    read_appended_rows,
    start_append_sink,
    start_foreach_batch,
)

_LABEL_SCHEMA = "word_id bigint, word string, cluster_id bigint, distance double"
_LEARNED_LABEL_SCHEMA = "word_id bigint, word string, batch string, cluster_id bigint, center string, distance double"


def start_labelling(
    words: DataFrame,
    centers: Centers,
    output: str,
    interval: str | None = None,
    method: Distance = Distance.MEAN,
) -> StreamingQuery:
    """Label each incoming word with the nearest of the fixed ``centers`` and append it to a table."""
    labelled = assign_clusters(words.select("word_id", "word"), centers, method)
    return start_append_sink(labelled.drop("center"), output, interval)


def read_labelled_words(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of ``start_labelling``: ``word_id, word, cluster_id, distance``."""
    return read_appended_rows(spark, output, _LABEL_SCHEMA)


def _letter_counts_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = """
        cluster_id bigint, position int, letter string, n_words bigint, n_occurrences bigint, distance_sum double
    """
    return KeyedTable(
        spark, f"{output}/letter_counts", schema, LETTER_KEYS, found_by=["cluster_id"]
    )


def read_learned_centers(
    spark: SparkSession, start: Centers, output: str
) -> dict[int, str]:
    """Return the centres learned so far by ``start_learning``: the mode centroid of each cluster's words."""
    return update_centers(start, _letter_counts_table(spark, output).read())


def start_learning(
    words: DataFrame,
    start: Centers,
    output: str,
    interval: str | None = None,
    method: Distance = Distance.MEAN,
) -> StreamingQuery:
    """Run online k-means: label each batch using the current centres, then update the centres.

    The model is a table of letter counts per cluster and position, which does not grow with the stream.
    A batch's labels are committed before its counts, so a retried batch either reuses its saved labels or
    sees the same centres as on its first attempt.
    """
    spark = words.sparkSession
    counts = _letter_counts_table(spark, output)
    make_folder(spark, f"{output}/labels")

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        path = f"{output}/labels/{change_id}"
        if not exists(spark, path):
            labelled = assign_clusters(
                batch_df, read_learned_centers(spark, start, output), method
            )
            save_dataset(labelled.withColumn("batch", lit(change_id)), path)
        labels = load_dataset(spark, path, _LEARNED_LABEL_SCHEMA)
        counts.add(letter_counts(labels.withColumn("freq", lit(1))), change_id)

    return start_foreach_batch(
        words.select("word_id", "word"), output, process_batch, interval
    )


def read_learned_labels(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of ``start_learning``: each word with its ``batch`` and its centre at assignment time."""
    return spark.read.schema(_LEARNED_LABEL_SCHEMA).parquet(
        f"{output}/labels", recursiveFileLookup=True
    )
