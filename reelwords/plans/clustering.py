"""Queries that cluster words by spelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelwords.functions.distance import Distance
from reelwords.jobs import word_clusters
from reelwords.models.word_kmeans import (
    WordKMeans,
    fit_on_samples,
    materialize_vocabulary,
)
from reelwords.operators import centroids, clusters
from reelwords.operators.centroids import Centroid
from reelwords.operators.pages import explode_html_words
from reelwords.operators.words import vocabulary
from reelwords.plans.spelling import VOCABULARY_SQL, offset_distances_sql
from reelwords.scaling import ensure_parallelism
from reelwords.sources.folders import make_scratch_folder
from reelwords.sources.tables import load_table

N_SAMPLED_CENTERS = 300
N_CENTERS_FROM_SAMPLES = 2000
HALVING_STRIDE_KMEANS = WordKMeans(
    distance=Distance.HALVING, centroid=Centroid.STRIDE, keep_empty=False
)


def start_centers(spark: SparkSession, data_dir: str) -> dict[int, str]:
    """Load the initial cluster centers from the data directory."""
    return clusters.collect_centers(load_table(spark, data_dir, "start_centers"))


def _load_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(vocabulary(load_table(spark, data_dir, "word_list")))


def sample_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 300 distinct words to use as initial centers."""
    return clusters.sample_centers(
        vocabulary(load_table(spark, data_dir, "word_list")), N_SAMPLED_CENTERS
    )


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each distinct word to its nearest initial center."""
    return clusters.assign_clusters(
        _load_vocabulary(spark, data_dir), start_centers(spark, data_dir)
    )


ASSIGNED_WORDS_SQL = f"""
SELECT word, freq, cluster_id, center, list_sum(h) / len(h) AS distance
FROM (SELECT *, {offset_distances_sql("word", "center")} AS h FROM ({VOCABULARY_SQL}), start_centers)
QUALIFY row_number() OVER (PARTITION BY word ORDER BY distance, cluster_id) = 1
"""


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each initial cluster's mode centroid: the most frequent letter at each position."""
    return centroids.compute_centroids(assign_clusters(spark, data_dir)).drop(
        "center", "distance_sum"
    )


MODE_CENTROIDS_SQL = f"""
WITH assigned AS ({ASSIGNED_WORDS_SQL}),
sizes AS (
    SELECT cluster_id, count(*) AS n_words, sum(freq)::BIGINT AS n_occurrences,
           ceil(sum(freq * length(word)) / sum(freq)) AS width
    FROM assigned GROUP BY ALL),
winners AS (
    SELECT cluster_id, place, word[place] AS letter
    FROM (SELECT *, unnest(generate_series(1, length(word))) AS place FROM assigned)
    GROUP BY cluster_id, place, letter
    QUALIFY row_number() OVER (PARTITION BY cluster_id, place ORDER BY sum(freq) DESC, letter) = 1)
SELECT cluster_id, n_words, n_occurrences, string_agg(letter, '' ORDER BY place) AS centroid
FROM sizes JOIN winners USING (cluster_id) WHERE place <= width GROUP BY ALL
"""


def cluster_centroids_stride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each initial cluster's stride centroid: every n-th letter of its n concatenated occurrences."""
    stride_centroids = centroids.compute_centroids(
        assign_clusters(spark, data_dir), Centroid.STRIDE
    )
    return stride_centroids.select("cluster_id", "n_occurrences", "centroid")


STRIDE_CENTROIDS_SQL = f"""
SELECT cluster_id, n_occurrences,
       array_to_string(list_transform(range(0, length(joined), n_occurrences), lambda i: joined[i + 1]), '')
           AS centroid
FROM (SELECT cluster_id, sum(freq)::BIGINT AS n_occurrences,
             string_agg(repeat(word, freq), '' ORDER BY word) AS joined
      FROM ({ASSIGNED_WORDS_SQL}) GROUP BY ALL)
"""


def center_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far the initial centers move in one iteration."""
    centers = start_centers(spark, data_dir)
    assignments = clusters.assign_clusters(_load_vocabulary(spark, data_dir), centers)
    return clusters.compute_center_shift(
        centroids.compute_centroids(assignments), len(centers)
    )


CENTER_SHIFT_SQL = f"""
SELECT count(*) AS n_clusters, count(*) FILTER (centroid <> center) AS n_moved,
       avg(coalesce(list_avg({offset_distances_sql("center", "centroid")}), 0)) AS shift
FROM start_centers LEFT JOIN ({MODE_CENTROIDS_SQL}) USING (cluster_id)
"""


def cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, compactness and most frequent words of each initial cluster."""
    return clusters.compute_cluster_quality(
        assign_clusters(spark, data_dir), load_table(spark, data_dir, "start_centers")
    )


CLUSTER_QUALITY_SQL = f"""
SELECT cluster_id, center, count(word) AS n_words, coalesce(sum(freq), 0)::BIGINT AS n_occurrences,
       coalesce(sum(freq) / sum(sum(freq)) OVER (), 0) AS share,
       sum(freq * distance) / sum(freq) AS avg_distance, sum(freq * length(word)) / sum(freq) AS avg_length,
       coalesce(list(word ORDER BY freq DESC, word) FILTER (word IS NOT NULL), [])[:5] AS top_words
FROM start_centers LEFT JOIN ({ASSIGNED_WORDS_SQL}) USING (cluster_id, center) GROUP BY cluster_id, center
"""


def cluster_heading_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each initial cluster's purity and lift, using the words' headings as labels."""
    return clusters.compute_heading_agreement(
        load_table(spark, data_dir, "word_list"), start_centers(spark, data_dir)
    )


HEADING_AGREEMENT_SQL = f"""
WITH cells AS (
    SELECT cluster_id, heading, count(*) AS n
    FROM word_list JOIN ({ASSIGNED_WORDS_SQL}) USING (word) WHERE heading IS NOT NULL GROUP BY ALL)
SELECT cluster_id, (sum(n) OVER (PARTITION BY cluster_id))::BIGINT AS n_occurrences, heading AS top_heading,
       n / n_occurrences AS purity, purity / (sum(n) OVER (PARTITION BY heading) / sum(n) OVER ()) AS lift
FROM cells QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY n DESC, heading) = 1
"""


def _cluster_from_initial_centers(
    spark: SparkSession, data_dir: str, kmeans: WordKMeans
) -> DataFrame:
    words = materialize_vocabulary(load_table(spark, data_dir, "word_list"))
    final_iteration = kmeans.fit(words, start_centers(spark, data_dir))
    return kmeans.members(words, final_iteration.centers).withColumn(
        "rounds", lit(final_iteration.round_no)
    )


def word_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run string k-means from the initial centers, with the mean distance and mode centroids."""
    return _cluster_from_initial_centers(spark, data_dir, WordKMeans())


def word_kmeans_halving_stride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run string k-means with the halving distance and stride centroids, dropping empty clusters."""
    return _cluster_from_initial_centers(spark, data_dir, HALVING_STRIDE_KMEANS)


def word_kmeans_best_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run string k-means with the best-alignment distance to avoid the bias towards short centers."""
    return _cluster_from_initial_centers(
        spark, data_dir, WordKMeans(distance=Distance.BEST_PADDED)
    )


def word_kmeans_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two iterations, resume from the checkpoint until convergence, and return per-iteration metrics."""
    words = materialize_vocabulary(load_table(spark, data_dir, "word_list"))
    run_args = (
        words,
        start_centers(spark, data_dir),
        make_scratch_folder(spark, "kmeans-state"),
        WordKMeans(epsilon=0),
    )
    word_clusters.cluster_with_checkpoints(*run_args, stop_after=2)
    return word_clusters.cluster_with_checkpoints(*run_args)


def word_kmeans_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 2,000 centers on samples and assign each distinct word to the nearest by best-alignment distance."""
    words = materialize_vocabulary(load_table(spark, data_dir, "word_list"))
    initial_centers = clusters.collect_centers(
        clusters.sample_centers(words, N_CENTERS_FROM_SAMPLES)
    )
    return clusters.assign_clusters(
        words, fit_on_samples(words, initial_centers), Distance.BEST_PADDED
    )


def cluster_page_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all words of the article pages into 50 clusters, write them as text and read the members back."""
    output_dir = f"{make_scratch_folder(spark, 'page-clusters')}/clusters"
    return word_clusters.cluster_page_words(
        load_table(spark, data_dir, "article_pages"), output_dir
    )


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster assignments for the nine standard configurations, to show how clusters split as K grows."""
    output_dir = make_scratch_folder(spark, "sweep")
    word_clusters.run_parameter_sweep(
        load_table(spark, data_dir, "word_list"), output_dir
    )
    return word_clusters.load_sweep_members(spark, output_dir)


def kmeans_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the word list with the nine standard configurations, save each result, and return all centers."""
    sweep_centers = word_clusters.run_parameter_sweep(
        load_table(spark, data_dir, "word_list"), make_scratch_folder(spark, "sweep")
    )
    return sweep_centers.withColumn("epsilon", col("epsilon").cast("int"))


def page_clustering_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep the words of the article pages, with start words drawn from occurrences, halving and strides."""
    occurrences = explode_html_words(load_table(spark, data_dir, "article_pages"))
    output_dir = make_scratch_folder(spark, "study")
    sweep_centers = word_clusters.run_parameter_sweep(
        occurrences, output_dir, rules=HALVING_STRIDE_KMEANS, distinct_starts=False
    )
    return sweep_centers.withColumn("epsilon", col("epsilon").cast("int"))
