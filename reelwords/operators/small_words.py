"""Stop-word ratios of texts, a simple indicator of English prose."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    size,
    split,
    try_divide,
)

from reelwords.codes import STOP_WORDS
from reelwords.functions.text import word_counts, split_words


def _add_word_counts(
    df: DataFrame, text_col: str, stop_words: Sequence[str]
) -> DataFrame:
    # Filters on generator output are not pushed down, so filtering on the counts does not tokenize the text again.
    return df.select("*", inline(array(word_counts(text_col, stop_words))))


def _small_ratio_expr() -> Column:
    return try_divide("n_small", "n_words")


def compute_small_word_ratio(
    df: DataFrame, text_col: str = "text", stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Replace ``text_col`` with ``n_words``, ``n_small`` and the stop-word ``ratio`` (null if there are no words)."""
    return (
        _add_word_counts(df, text_col, stop_words)
        .drop(text_col)
        .withColumn("ratio", _small_ratio_expr())
    )


def compute_small_word_totals(
    paragraphs: DataFrame,
    group_cols: Sequence[str],
    text_col: str = "text",
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Compute word counts, the stop-word ratio and ``n_paragraphs`` per group. Null texts are not counted."""
    totals = (
        _add_word_counts(paragraphs, text_col, stop_words)
        .groupBy(*group_cols)
        .agg(
            count(text_col).alias("n_paragraphs"),
            F.sum("n_words").alias("n_words"),
            F.sum("n_small").alias("n_small"),
        )
    )
    return totals.withColumn("ratio", _small_ratio_expr())


def compute_small_word_distribution(
    df: DataFrame, text_col: str = "text", stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Replace ``text_col`` with one row per stop word: the ``word``, its count ``n`` and its ``share`` of all words."""
    passthrough_cols = [name for name in df.columns if name != text_col]
    tokenized = df.select(
        *passthrough_cols, split_words(text_col).alias("_words")
    ).select(
        *passthrough_cols,
        size("_words").alias("_n_words"),
        F.filter("_words", lambda word: word.isin(*stop_words)).alias("_small"),
    )
    occurrence_count = (
        size("_small") - size(array_remove("_small", col("word")))
    ).cast("bigint")
    exploded = tokenized.withColumn("word", explode(lit(list(stop_words))))
    return exploded.select(
        *passthrough_cols,
        "word",
        occurrence_count.alias("n"),
        try_divide(occurrence_count, "_n_words").alias("share"),
    )


def _count_paragraph_words(
    documents: DataFrame, group_col: str, stop_words: Sequence[str]
) -> DataFrame:
    """Return word counts for each line of ``text`` that contains at least one word."""
    lines = documents.select(group_col, explode(split("text", "\n")).alias("line"))
    return _add_word_counts(lines, "line", stop_words).filter(col("n_words") > 0)


def compute_small_word_histogram(
    documents: DataFrame,
    group_col: str = "lang",
    n_buckets: int = 20,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Compute an equal-width histogram of the stop-word ratio over each group's paragraphs (lines of ``text``).

    A ratio of exactly 1 falls into a separate bucket with index ``n_buckets``.
    """
    bucket = expr(f"({n_buckets:d} * n_small) div n_words").cast("int").alias("bucket")
    counts = (
        _count_paragraph_words(documents, group_col, stop_words)
        .groupBy(group_col, bucket)
        .agg(count("*").alias("n_paragraphs"))
    )
    return counts.withColumn(
        "share",
        col("n_paragraphs") / F.sum("n_paragraphs").over(Window.partitionBy(group_col)),
    )


def compute_small_word_quantiles(
    documents: DataFrame,
    group_col: str = "source",
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 1_000,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Estimate percentiles (``pct``) of the stop-word ``ratio`` over each group's paragraphs (lines of ``text``).

    Uses mergeable quantile sketches to avoid a sort. The relative rank error is at most 1 / ``accuracy``.
    """
    quantiles = percentile_approx(
        _small_ratio_expr(), [percentile / 100 for percentile in percentiles], accuracy
    )
    summary = (
        _count_paragraph_words(documents, group_col, stop_words)
        .groupBy(group_col)
        .agg(
            lit(list(percentiles)).alias("pct"),
            count("*").alias("n_paragraphs"),
            quantiles.alias("ratio"),
        )
    )
    return summary.select(
        group_col, "n_paragraphs", inline(arrays_zip("pct", "ratio"))
    ).select(summary.columns)
