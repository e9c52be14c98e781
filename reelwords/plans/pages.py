"""Queries on stored HTML pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from reelwords.jobs.texts import compute_stop_word_ratios
from reelwords.operators import pages
from reelwords.operators.small_words import compute_small_word_totals
from reelwords.sources import html_files
from reelwords.sources.folders import make_scratch_folder
from reelwords.sources.tables import load_table


def _load_article_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    articles = load_table(spark, data_dir, "article_pages")
    return pages.explode_html_paragraphs(
        articles, pages.ARTICLE_CONTAINER, pages.ARTICLE_SKIP
    )


def read_html_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one file per article, read the files back, and return each page's length and checksum."""
    archive_dir = f"{make_scratch_folder(spark, 'html')}/pages"
    html_files.write_html_pages(
        load_table(spark, data_dir, "article_pages"), archive_dir
    )
    return html_files.read_html_pages(spark, archive_dir).select(
        "page_id",
        length("html").cast("bigint").alias("n_chars"),
        sha2("html", 256).alias("sha256"),
    )


PAGE_CHECKSUMS_SQL = """
SELECT page_id, length(html) AS n_chars, sha256(html) AS sha256 FROM article_pages WHERE html <> ''
"""


def html_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of each article's content paragraphs, excluding the infobox."""
    return _load_article_paragraphs(spark, data_dir).select(
        "page_id", "para_idx", "text"
    )


def html_paragraphs_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract paragraphs from the ``article`` element of generic web pages."""
    paragraphs = pages.explode_html_paragraphs(
        load_table(spark, data_dir, "pages"), container="article"
    )
    return paragraphs.select("page_id", "para_idx", "text")


def html_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the words of each article page in document order, including the head and navigation."""
    return pages.explode_html_words(load_table(spark, data_dir, "article_pages"))


def page_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word frequencies over the latest fetch of each article, excluding scripts and styles."""
    return pages.build_page_vocabulary(load_table(spark, data_dir, "article_pages"))


def small_words_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stop-word ratio for each heading-delimited section of each article."""
    return compute_small_word_totals(
        _load_article_paragraphs(spark, data_dir), ["page_id", "section_idx", "heading"]
    )


def small_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stop-word ratio of each article paragraph as text, and read it back."""
    output_dir = f"{make_scratch_folder(spark, 'small-words')}/shares"
    return compute_stop_word_ratios(
        load_table(spark, data_dir, "article_pages"), output_dir
    )
