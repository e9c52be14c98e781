"""Extract paragraphs and words from stored HTML pages. These operators never fail on malformed markup."""

from collections.abc import Callable, Collection, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    concat,
    count_if,
    desc,
    isnotnull,
    posexplode,
    size,
)

from reelwords.functions.markup import CODE_ELEMENTS, extract_paragraphs, page_text
from reelwords.functions.text import split_words
from reelwords.operators.words import tokenize
from reelwords.scaling import ensure_parallelism, first_per_group

# Encyclopedia page layout: the element that contains the article, whose first paragraph is an infobox.
ARTICLE_CONTAINER = "#mw-content-text"
ARTICLE_SKIP = 1

_SLICE_CHARS = 1 << 18


def _parse_in_slices(
    batches: Iterator[pa.Array],
    parse: Callable[[str], object],
    return_type: pa.DataType,
) -> Iterator[pa.Array]:
    """Parse one page at a time, yielding the results after every ``_SLICE_CHARS`` characters of markup.

    As Python objects, a whole batch of pages and its results would use many times the Arrow batch's memory.
    """
    for pages in batches:
        results, n_chars = [], 0
        for page in pages:
            if n_chars >= _SLICE_CHARS:
                yield pa.array(results, return_type)
                results, n_chars = [], 0
            html = page.as_py() or ""
            results.append(parse(html))
            n_chars += len(html)
        yield pa.array(results, return_type)


def paragraphs_of(html: Column | str, container: str | None = None) -> Column:
    """Parse a page's paragraphs into an array of ``section_idx, heading, text``; see ``markup.extract_paragraphs``."""
    paragraph_type = pa.struct(
        {"section_idx": pa.int32(), "heading": pa.string(), "text": pa.string()}
    )

    @arrow_udf("array<struct<section_idx: int, heading: string, text: string>>")
    def parse_paragraphs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _parse_in_slices(
            batches,
            lambda page: extract_paragraphs(page, container),
            pa.list_(paragraph_type),
        )

    return parse_paragraphs(html)


def text_of(html: Column | str, exclude_tags: Collection[str] = ()) -> Column:
    """Extract all text from a page, skipping elements whose lower-case tag names are in ``exclude_tags``."""

    @arrow_udf("string")
    def extract_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _parse_in_slices(
            batches, lambda page: page_text(page, exclude_tags), pa.string()
        )

    return extract_text(html)


def explode_html_paragraphs(
    pages: DataFrame, container: str | None = None, skip: int = 0
) -> DataFrame:
    """Return one row per paragraph: ``page_id, para_idx, section_idx, heading, text``.

    ``container`` is a tag name or ``#id``. ``para_idx`` is zero-based, and the first ``skip`` paragraphs
    of each page are dropped. Empty paragraphs are kept.
    """
    partitioned_pages = ensure_parallelism(pages.select("page_id", "html"))
    paragraphs = partitioned_pages.select(
        "page_id",
        posexplode(paragraphs_of("html", container)).alias("para_idx", "paragraph"),
    )
    return paragraphs.filter(col("para_idx") >= skip).select(
        "page_id", "para_idx", "paragraph.*"
    )


def explode_html_words(
    pages: DataFrame, exclude_tags: Collection[str] = ()
) -> DataFrame:
    """Tokenize each page, including its head and menus, into ``page_id, pos, word`` rows, preserving case."""
    partitioned_pages = ensure_parallelism(pages.select("page_id", "html"))
    return tokenize(
        partitioned_pages.select(
            "page_id", text_of("html", exclude_tags).alias("text")
        ),
        lower=False,
    )


def get_latest_fetches(pages: DataFrame) -> DataFrame:
    """Return the latest row with non-null ``html`` for each ``url``, by ``fetched_at`` and then ``page_id``."""
    order_by = [desc("fetched_at"), desc("page_id")]
    return first_per_group(pages.filter(isnotnull("html")), ["url"], order_by)


def build_page_vocabulary(pages: DataFrame) -> DataFrame:
    """Compute ``freq`` and ``n_pages`` for each ``word`` in the latest fetches, excluding scripts and styles."""
    page_words = get_latest_fetches(pages).select(
        split_words(text_of("html", CODE_ELEMENTS), lower=False).alias("words")
    )
    # Appending a page's distinct words to its word array gives both counts without a distinct aggregate,
    # which would shuffle a row per page and word.
    exploded_words = page_words.select(
        size("words").alias("n_words"),
        posexplode(concat("words", array_distinct("words"))).alias("pos", "word"),
    )
    is_occurrence = col("pos") < col("n_words")
    return exploded_words.groupBy("word").agg(
        count_if(is_occurrence).alias("freq"), count_if(~is_occurrence).alias("n_pages")
    )
