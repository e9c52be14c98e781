"""Text-processing jobs for word rows and stored HTML pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from reelwords.codes import REPLACEMENT_LETTERS
from reelwords.operators.pages import (
    ARTICLE_CONTAINER,
    ARTICLE_SKIP,
    explode_html_paragraphs,
)
from reelwords.operators.small_words import compute_small_word_ratio
from reelwords.operators.words import replace_letters
from reelwords.scaling import ensure_parallelism
from reelwords.sources.datasets import save_dataset, save_text
from reelwords.sources.word_rows import read_word_rows


def mutate_word_file(
    spark: SparkSession,
    source: str,
    output: str,
    letters: str = REPLACEMENT_LETTERS,
    seed: int = 1,
) -> DataFrame:
    """Replace a random letter of every word in a file of word rows, once for each of ``letters``.

    Writes ``letter, words, changed`` to ``output`` as a typed dataset and returns the reloaded result.
    """
    # Assigned directly on a file scan, this id is stable across task retries. It gives duplicate lines independent random values.
    indexed_df = read_word_rows(spark, source).withColumn(
        "row_id", monotonically_increasing_id()
    )
    mutated_df = replace_letters(
        ensure_parallelism(indexed_df), letters, seed, "row_id"
    )
    return save_dataset(mutated_df.select("letter", "words", "changed"), output)


def compute_stop_word_ratios(
    pages: DataFrame,
    output: str,
    container: str | None = ARTICLE_CONTAINER,
    skip: int = ARTICLE_SKIP,
) -> DataFrame:
    """Write each content paragraph's stop word ratio to ``output`` as a line of text, and reload the result."""
    paragraphs = explode_html_paragraphs(pages, container, skip).select(
        "page_id", "para_idx", "text"
    )
    return save_text(compute_small_word_ratio(paragraphs), output)
