"""Queries on spelling similarity between words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from reelwords.functions.distance import Distance
from reelwords.operators import neighbours, word_pairs
from reelwords.operators.words import vocabulary
from reelwords.scaling import ensure_parallelism
from reelwords.sources.tables import load_table
from reelwords.sources.word_rows import split_words

VOCABULARY_SQL = (
    "SELECT word, count(*) AS freq FROM word_list WHERE word <> '' GROUP BY word"
)


def offset_distances_sql(a: str, b: str) -> str:
    """Build SQL that lists the Hamming distance at each offset of the shorter word within the longer one."""
    return f"""
    CASE WHEN {a} <> '' AND {b} <> '' THEN list_transform(range(abs(length({a}) - length({b})) + 1), lambda o:
        len(list_filter(range(1, least(length({a}), length({b})) + 1), lambda i:
            {a}[i + o * (length({a}) > length({b}))::INT] <> {b}[i + o * (length({b}) > length({a}))::INT])))
    END"""


PAIR_OFFSETS_SQL = (
    f"SELECT *, {offset_distances_sql('word_a', 'word_b')} AS h FROM word_pairs"
)


def _load_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary(load_table(spark, data_dir, "word_list"))


def _compute_pair_distances(
    spark: SparkSession, data_dir: str, method: Distance
) -> DataFrame:
    scored_df = word_pairs.add_word_distance(
        ensure_parallelism(load_table(spark, data_dir, "word_pairs")), method=method
    )
    return scored_df.select("pair_id", "distance")


def hamming_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Hamming distance for each pair of equal-length words."""
    return word_pairs.add_hamming_distance(
        load_table(spark, data_dir, "word_pairs")
    ).select("pair_id", "distance")


HAMMING_DISTANCES_SQL = f"SELECT pair_id, CASE WHEN len(h) = 1 THEN h[1] END::INT AS distance FROM ({PAIR_OFFSETS_SQL})"


def word_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word pair's mean Hamming distance over all alignments."""
    return _compute_pair_distances(spark, data_dir, Distance.MEAN)


MEAN_DISTANCES_SQL = (
    f"SELECT pair_id, list_avg(h) AS distance FROM ({PAIR_OFFSETS_SQL})"
)


def word_distances_halving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an integer running average of each word pair's Hamming distances, halving at each step."""
    return _compute_pair_distances(spark, data_dir, Distance.HALVING)


HALVING_DISTANCES_SQL = f"""
SELECT pair_id, CASE WHEN len(h) = 1 THEN h[1]
                     WHEN len(h) > 1 THEN list_reduce([0] || h[:-2], lambda s, next: (s + next) // 2)
                END::INT AS distance
FROM ({PAIR_OFFSETS_SQL})
"""


def word_distances_best_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word pair's Hamming distance at its best alignment, plus the length difference."""
    return _compute_pair_distances(spark, data_dir, Distance.BEST_PADDED)


BEST_PADDED_DISTANCES_SQL = f"SELECT pair_id, (list_min(h) + len(h) - 1)::INT AS distance FROM ({PAIR_OFFSETS_SQL})"


def distance_length_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the mean distance's bias towards short words, compared with the best-alignment distance."""
    return word_pairs.compute_distance_length_bias(
        ensure_parallelism(load_table(spark, data_dir, "word_pairs"))
    )


DISTANCE_LENGTH_BIAS_SQL = f"""
SELECT least(length(word_a), length(word_b))::INT AS short_len,
       greatest(length(word_a), length(word_b))::INT AS long_len,
       count(*) AS n_pairs, avg(list_avg(h)) AS avg_mean, avg(list_min(h) + len(h) - 1) AS avg_best_padded
FROM ({PAIR_OFFSETS_SQL}) WHERE h IS NOT NULL GROUP BY ALL
"""


def similar_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of vocabulary words that differ in exactly one position."""
    return neighbours.find_similar_word_pairs(_load_vocabulary(spark, data_dir))


SIMILAR_WORD_PAIRS_SQL = f"""
WITH cuts AS (
    SELECT word, freq, place, left(word, place) AS head, substr(word, place + 2) AS tail
    FROM (SELECT *, unnest(range(length(word))) AS place FROM ({VOCABULARY_SQL})))
SELECT a.word AS word_a, b.word AS word_b, place::INT AS position, a.freq AS freq_a, b.freq AS freq_b
FROM cuts AS a JOIN cuts AS b USING (place, head, tail) WHERE a.word < b.word
"""


def nearest_known_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each word in the word lines to the nearest vocabulary word, correcting up to two substitutions."""
    words_df = load_table(spark, data_dir, "word_lines").select(
        explode(split_words("line")).alias("word")
    )
    return neighbours.find_nearest_known_words(
        vocabulary(words_df), _load_vocabulary(spark, data_dir)
    )


def approx_nearest_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an approximate nearest neighbour of the same length for each vocabulary word."""
    return neighbours.find_approx_nearest_words(_load_vocabulary(spark, data_dir))


def word_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the vocabulary into families: connected components linked by single-letter substitutions."""
    return neighbours.find_word_families(_load_vocabulary(spark, data_dir))
