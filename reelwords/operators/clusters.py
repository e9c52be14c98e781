"""Operators for clustering words by spelling: centre initialization, cluster assignment and evaluation.

The centres are a model whose size is set by the user, not by the data, so they are held in a dict and sent to the tasks.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    least,
    length,
    lit,
    log,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import StructType

from reelwords.functions.distance import Distance, word_distance
from reelwords.functions.spelling import find_nearest_centers
from reelwords.functions.stats import best, total, deterministic_uniform
from reelwords.scaling import (
    ensure_parallelism,
    collect_ranked_list,
    get_shuffle_partitions,
    top_per_group,
)
from reelwords.sources.folders import materialize

Centers = Mapping[int, str]
MAX_CENTERS = 1_000_000


def sample_centers(
    vocabulary: DataFrame, k: int, seed: int = 1, distinct: bool = True
) -> DataFrame:
    """Sample ``k`` words without replacement, or all if there are fewer, as a zero-based ``cluster_id`` and ``center``.

    Sampling is uniform over distinct words. With ``distinct=False`` it is uniform over occurrences, so a
    frequent word may initialize several clusters. Words are ordered by a seeded hash, so the result does
    not depend on row order and a smaller sample is a prefix of a larger one.
    """
    if not 0 < k <= MAX_CENTERS:
        raise ValueError(f"k must be from 1 to {MAX_CENTERS}")
    if distinct:
        sampling_keys = vocabulary.select(
            xxhash64(lit(seed), "word").alias("ticket"), "word"
        )
    else:
        sampling_keys = _draw_sampling_keys(vocabulary, k, seed)
    sample = sampling_keys.orderBy("ticket", "word").limit(k)
    sorted_words = sample.agg(
        sort_array(collect_list(struct("ticket", "word")))["word"].alias("words")
    )
    centers = sorted_words.select(posexplode("words").alias("cluster_id", "center"))
    return centers.withColumn("cluster_id", col("cluster_id").cast("bigint"))


def _draw_sampling_keys(vocabulary: DataFrame, k: int, seed: int) -> DataFrame:
    """Generate a random sampling key (``ticket``) for each occurrence that could rank among the ``k`` smallest.

    With exponentially distributed keys, the gaps between a word's sorted keys are also exponential, with a rate
    equal to the number of remaining occurrences. The smallest keys can therefore be generated without the rest.
    """
    gap = -log(deterministic_uniform(seed, "word", "taken")) / (
        col("freq") - col("taken")
    )
    candidates = vocabulary.withColumn("taken", lit(0)).orderBy(gap, "word").limit(k)
    occurrence_indices = sequence(lit(0), least("freq", lit(k)).cast("int") - 1)
    sampling_key = F.sum(gap).over(Window.partitionBy("word").orderBy("taken"))
    # Set the partition count explicitly, or AQE would coalesce these few rows and explode them all in one task.
    repartitioned = candidates.repartition(
        get_shuffle_partitions(vocabulary.sparkSession), "word"
    )
    return repartitioned.withColumn("taken", explode(occurrence_indices)).select(
        sampling_key.alias("ticket"), "word"
    )


def collect_centers(centers: DataFrame) -> dict[int, str]:
    """Collect ``cluster_id, center`` rows into a dict and validate that they form a usable model."""
    rows = centers.select("cluster_id", "center").take(MAX_CENTERS + 1)
    if len(rows) > MAX_CENTERS:
        raise ValueError(f"at most {MAX_CENTERS} centres are supported")
    centers_by_id = dict(rows)
    if (
        len(centers_by_id) < len(rows)
        or None in centers_by_id
        or not all(centers_by_id.values())
    ):
        raise ValueError(
            "every centre needs its own cluster_id and at least one letter"
        )
    return centers_by_id


def assign_clusters(
    words: DataFrame, centers: Centers, method: Distance | str = Distance.MEAN
) -> DataFrame:
    """Assign each row with a non-empty ``word`` to its nearest centre, adding ``cluster_id, center, distance``.

    Ties are broken by the lowest ``cluster_id``, and the result is empty if there are no centres. No shuffle
    or cross join of words and centres is needed, so this also works on streaming DataFrames.
    """
    method = Distance(method)
    cluster_ids = sorted(centers)
    center_words = [centers[cluster_id] for cluster_id in cluster_ids]

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_array = pa.array(cluster_ids, pa.int64())
        center_array = pa.array(center_words, pa.string())
        for batch in batches:
            encoded = batch["word"].dictionary_encode()
            nearest, distances = find_nearest_centers(
                encoded.dictionary.to_pylist(), center_words, method
            )
            word_indices = encoded.indices.to_numpy()
            yield (
                batch.append_column("cluster_id", id_array.take(nearest[word_indices]))
                .append_column("center", center_array.take(nearest[word_indices]))
                .append_column("distance", pa.array(distances[word_indices]))
            )

    schema = (
        StructType(list(words.schema))
        .add("cluster_id", "long")
        .add("center", "string")
        .add("distance", "double")
    )
    return words.filter((col("word") != "") & lit(bool(centers))).mapInArrow(
        assign_batches, schema
    )


def compute_center_shift(
    centroids: DataFrame, n_clusters: int, method: Distance | str = Distance.MEAN
) -> DataFrame:
    """Aggregate ``compute_centroids`` output into one row: ``n_clusters``, ``n_moved`` and the mean ``shift``.

    ``n_clusters`` includes empty clusters, which have no centroid and contribute zero shift.
    """
    return centroids.agg(
        lit(n_clusters).cast("bigint").alias("n_clusters"),
        expr("count_if(centroid != center) AS n_moved"),
        try_divide(
            total(word_distance("center", "centroid", method)), lit(n_clusters)
        ).alias("shift"),
    )


def compute_cluster_quality(
    assignments: DataFrame, centers: DataFrame, n_top: int = 5
) -> DataFrame:
    """Compute the size, cohesion and ``top_words`` of each cluster, including empty clusters."""
    assignments = materialize(assignments)
    freq = col("freq")
    cluster_stats = assignments.groupBy("cluster_id").agg(
        count("*").alias("n_words"),
        F.sum(freq).alias("n_occurrences"),
        (F.sum(freq * col("distance")) / F.sum(freq)).alias("avg_distance"),
        (F.sum(freq * length("word")) / F.sum(freq)).alias("avg_length"),
    )
    most_frequent = top_per_group(
        assignments, ["cluster_id"], [freq.desc(), "word"], n_top
    )
    top_words = most_frequent.groupBy("cluster_id").agg(
        collect_ranked_list("word").alias("top_words")
    )
    clusters = centers.join(cluster_stats, "cluster_id", "left").join(
        top_words, "cluster_id", "left"
    )
    return clusters.fillna(0, ["n_words", "n_occurrences"]).select(
        "cluster_id",
        "center",
        "n_words",
        "n_occurrences",
        coalesce(
            col("n_occurrences") / assignments.select(F.sum(freq)).scalar(), lit(0.0)
        ).alias("share"),
        "avg_distance",
        "avg_length",
        coalesce("top_words", array()).alias("top_words"),
    )


def compute_heading_agreement(
    occurrences: DataFrame, centers: Centers, method: Distance | str = Distance.MEAN
) -> DataFrame:
    """Measure how well clusters agree with the ``heading`` label of each ``word`` occurrence.

    ``purity`` is the share of a cluster's most frequent heading, and ``lift`` divides it by that heading's
    share of all occurrences. A lift near 1 means that the cluster does not predict the heading.
    """
    word_heading_counts = (
        occurrences.filter(isnotnull("heading"))
        .groupBy("word", "heading")
        .agg(count("*").alias("n"))
    )
    assignments = assign_clusters(
        ensure_parallelism(word_heading_counts), centers, method
    )
    contingency_table = materialize(
        assignments.groupBy("cluster_id", "heading").agg(F.sum("n").alias("n"))
    )
    clusters = contingency_table.groupBy("cluster_id").agg(
        F.sum("n").alias("n_occurrences"),
        best("heading", "n").alias("top_heading"),
        (F.max("n") / F.sum("n")).alias("purity"),
    )
    heading_counts = contingency_table.groupBy(col("heading").alias("top_heading")).agg(
        F.sum("n").alias("n_heading")
    )
    overall_share = col("n_heading") / contingency_table.select(F.sum("n")).scalar()
    return clusters.join(heading_counts, "top_heading").select(
        *clusters.columns, (col("purity") / overall_share).alias("lift")
    )
