"""Per-article stop word ratios, updated from a stream of page fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode_outer, size
from pyspark.sql.streaming import StreamingQuery

from reelwords.operators.pages import (
    ARTICLE_CONTAINER,
    ARTICLE_SKIP,
    get_latest_fetches,
    paragraphs_of,
)
from reelwords.operators.small_words import compute_small_word_totals
from reelwords.sources.keyed_table import KeyedTable
from reelwords.streaming.running import start_foreach_batch


def article_ratios_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of the latest fetch per ``url``, with its paragraph and word counts and stop word ratio."""
    schema = """
        url string, fetched_at timestamp, page_id bigint,
        n_paragraphs bigint, n_words bigint, n_small bigint, ratio double
    """
    return KeyedTable(
        spark, f"{output}/articles", schema, ["url"], recency=["fetched_at", "page_id"]
    )


def start_article_shares(
    pages: DataFrame,
    output: str,
    interval: str | None = None,
    container: str | None = ARTICLE_CONTAINER,
    skip: int = ARTICLE_SKIP,
) -> StreamingQuery:
    """Start a query that updates ``article_ratios_table``. Batches append their latest fetches without a lookup."""
    articles = article_ratios_table(pages.sparkSession, output)

    def process_batch(fetches: DataFrame, change_id: str) -> None:
        parsed = get_latest_fetches(fetches).withColumn(
            "texts", paragraphs_of("html", container)["text"]
        )
        paragraphs = parsed.withColumn(
            "text", explode_outer(F.slice("texts", skip + 1, size("texts")))
        )
        articles.upsert(
            compute_small_word_totals(paragraphs, ["url", "fetched_at", "page_id"]),
            change_id,
        )

    return start_foreach_batch(pages, output, process_batch, interval)
