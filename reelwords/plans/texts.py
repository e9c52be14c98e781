"""Queries on plain-text documents and word-row files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from reelwords.jobs.texts import mutate_word_file
from reelwords.operators import small_words, words
from reelwords.scaling import ensure_parallelism
from reelwords.sources import word_rows
from reelwords.sources.datasets import export_lines, save_dataset
from reelwords.sources.folders import make_scratch_folder
from reelwords.sources.tables import load_table

SMALL_WORDS_SQL = "['and', 'or', 'the', 'a', 'an', 'at', 'on', 'in']"


def _word_counts_sql(relation: str) -> str:
    """Build SQL that adds ``words``, ``n_words`` and ``n_small`` to a relation with a ``text`` column."""
    return rf"""
    SELECT *, list_filter(string_split(regexp_replace(lower(coalesce(text, '')), '[^\p{{L}} ]', '', 'g'), ' '),
                          lambda word: word <> '') AS words,
           len(words) AS n_words, len(list_filter(words, lambda word: word IN {SMALL_WORDS_SQL})) AS n_small
    FROM {relation}
    """


DOCUMENT_WORDS_SQL = _word_counts_sql("documents")
PARAGRAPH_WORDS_SQL = _word_counts_sql(
    "(SELECT lang, source, unnest(string_split(text, chr(10))) AS text FROM documents)"
)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(load_table(spark, data_dir, "documents"))


def _export_word_lines(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Export the ``word_lines`` table as text files and return their path and an unused output path."""
    scratch_dir = make_scratch_folder(spark, "word-rows")
    return (
        export_lines(load_table(spark, data_dir, "word_lines"), f"{scratch_dir}/text"),
        f"{scratch_dir}/output",
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document into lowercase words with their positions."""
    return words.tokenize(_load_documents(spark, data_dir).select("doc_id", "text"))


TOKENS_SQL = f"""
SELECT doc_id, unnest(range(n_words))::INT AS pos, unnest(words) AS word FROM ({DOCUMENT_WORDS_SQL})
"""


def small_word_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's ratio of small words (stop words) to total words."""
    return small_words.compute_small_word_ratio(
        _load_documents(spark, data_dir).select("doc_id", "text")
    )


SMALL_WORD_RATIO_SQL = f"""
SELECT doc_id, n_words, n_small, n_small / nullif(n_words, 0) AS ratio FROM ({DOCUMENT_WORDS_SQL})
"""


def small_word_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative frequency of each small word per document."""
    return small_words.compute_small_word_distribution(
        _load_documents(spark, data_dir).select("doc_id", "text")
    )


SMALL_WORD_DISTRIBUTION_SQL = f"""
SELECT doc_id, word, len(list_filter(words, lambda other: other = word)) AS n, n / nullif(n_words, 0) AS share
FROM (SELECT *, unnest({SMALL_WORDS_SQL}) AS word FROM ({DOCUMENT_WORDS_SQL}))
"""


def small_word_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of paragraph-level small-word ratios for each language."""
    return small_words.compute_small_word_histogram(_load_documents(spark, data_dir))


SMALL_WORD_HISTOGRAM_SQL = f"""
SELECT lang, (20 * n_small // n_words)::INT AS bucket, count(*) AS n_paragraphs,
       count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share
FROM ({PARAGRAPH_WORDS_SQL}) WHERE n_words > 0 GROUP BY lang, bucket
"""


def approx_small_word_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of paragraph-level small-word ratios for each source."""
    return small_words.compute_small_word_quantiles(_load_documents(spark, data_dir))


# The sorted ratios whose percentiles ``approx_small_word_quantiles`` estimates.
PARAGRAPH_RATIOS_SQL = f"""
SELECT source, list_sort(list(n_small / n_words)) AS shares
FROM ({PARAGRAPH_WORDS_SQL}) WHERE n_words > 0 GROUP BY source
"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent words in the corpus, with approximate counts, as candidates for a small-word list."""
    return words.find_frequent_words(_load_documents(spark, data_dir))


# The exact counts that ``approx_frequent_words`` estimates.
WORD_FREQUENCIES_SQL = (
    f"SELECT word, count(*) AS freq FROM ({TOKENS_SQL}) GROUP BY word"
)


def read_word_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the variable-length lines of the word file as arrays of words."""
    input_path, _ = _export_word_lines(spark, data_dir)
    return word_rows.read_word_rows(spark, input_path)


WORD_ROWS_SQL = """
SELECT CASE WHEN rtrim(line, ';') = '' THEN [] ELSE string_split(rtrim(line, ';'), ';') END AS words FROM word_lines
"""


def save_load_word_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the word file to Parquet, read it back and add each row's word count."""
    input_path, output_path = _export_word_lines(spark, data_dir)
    return save_dataset(
        word_rows.read_word_rows(spark, input_path), output_path
    ).withColumn("n_words", size("words"))


WORD_ROW_LENGTHS_SQL = (
    f"SELECT words, len(words)::INT AS n_words FROM ({WORD_ROWS_SQL})"
)


def replace_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a random letter in every word of each line, with the random choices determined by the line id."""
    words_df = load_table(spark, data_dir, "word_lines").select(
        "line_id", word_rows.split_words("line").alias("words")
    )
    return words.replace_letters(ensure_parallelism(words_df), row_id="line_id")


def replace_letters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the word file, replace a random letter of every word with a, e and i, then save and reload the result."""
    return mutate_word_file(spark, *_export_word_lines(spark, data_dir))
