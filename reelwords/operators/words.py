"""Tokenization, word frequencies and random character substitution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    spark_partition_id,
    transform,
    xxhash64,
)

from reelwords.codes import REPLACEMENT_LETTERS, STOP_WORDS
from reelwords.functions.text import replace_letter, split_words

# Per-task sketches are first merged into this many shards, so that no single task has to merge them all.
_SKETCH_SHARDS = 1_000


def tokenize(df: DataFrame, text_col: str = "text", lower: bool = True) -> DataFrame:
    """Replace ``text_col`` with one row per ``word`` and its zero-based position ``pos``."""
    return df.select(
        "*", posexplode(split_words(text_col, lower)).alias("pos", "word")
    ).drop(text_col)


def vocabulary(occurrences: DataFrame) -> DataFrame:
    """Return each distinct non-empty ``word`` with its row count, ``freq``.

    Identical words have identical distances, so the spelling operators run on this much smaller
    deduplicated table, in which even the most frequent word is a single row.
    """
    return (
        occurrences.filter(col("word") != "")
        .groupBy("word")
        .agg(count("*").alias("freq"))
    )


def find_frequent_words(
    df: DataFrame,
    text_col: str = "text",
    inverse_support: int = 1000,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return words that make up at least 1 / ``inverse_support`` of all ``n_total`` words, with ``approx_freq``.

    There are no false negatives, and no word below half the threshold is reported. Each task keeps a
    fixed-size frequent-items sketch, so the vocabulary is never shuffled.
    """
    # A sketch that tracks m items overcounts by at most 3.5 / m of the total, and never undercounts.
    max_items_tracked = 8 * inverse_support
    words = df.withColumn("shard", spark_partition_id() % _SKETCH_SHARDS).select(
        "shard", explode(split_words(text_col)).alias("word")
    )
    shard_sketches = words.groupBy("shard").agg(
        expr(f"approx_top_k_accumulate(word, {max_items_tracked:d}) AS sketch"),
        count("*").alias("n"),
    )
    # Spark cannot combine zero sketches. A constant grouping key makes tasks with no input skip the combine.
    summary = shard_sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked:d}), {2 * inverse_support:d}) AS top"
        ),
        F.sum("n").alias("n_total"),
    )
    return (
        summary.select(inline("top").alias("word", "approx_freq"), "n_total")
        .filter(col("approx_freq") >= col("n_total") / inverse_support)
        .withColumn("is_small", col("word").isin(*stop_words))
    )


def replace_letters(
    df: DataFrame,
    letters: str = REPLACEMENT_LETTERS,
    seed: int = 1,
    row_id: Column | str = "words",
) -> DataFrame:
    """For each ``letter``, add ``changed``: the row's ``words``, each with one random character replaced by it.

    Positions come from hashing the seed, ``row_id``, letter and word index, so task retries are deterministic.
    By default a row is identified by its words, so duplicate rows get the same substitutions.
    """

    def perturb_word(word: Column, index: Column) -> Column:
        return replace_letter(
            word, xxhash64("_row_seed", "letter", index), col("letter")
        )

    return (
        df.withColumn("_row_seed", xxhash64(lit(seed), row_id))
        .withColumn("letter", explode(lit(list(letters))))
        .withColumn("changed", transform("words", perturb_word))
        .drop("_row_seed")
    )
