"""Tests for HTML parsing, word statistics and letter replacement against brute-force reference implementations."""

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array_repeat, lit

from reelwords.operators.words import find_frequent_words, replace_letters
from reelwords.plans import pages, streams, texts
from tests import brute_force
from tests.helpers import assert_same_rows, collect_rows, runs, table


@pytest.fixture(scope="module")
def articles(database):
    return dict(database.sql("SELECT page_id, html FROM article_pages").fetchall())


@pytest.fixture(scope="module")
def paragraphs(articles):
    """Return ``(page_id, para_idx, section, heading, text)`` for every article paragraph."""
    return [
        (page_id, index, *paragraph)
        for page_id, html in articles.items()
        for index, paragraph in enumerate(brute_force.article_paragraphs(html), start=1)
    ]


@pytest.fixture(scope="module")
def newest_page_ids(database):
    fetches = database.sql(
        "SELECT url, page_id FROM article_pages WHERE html IS NOT NULL ORDER BY fetched_at, page_id"
    )
    return dict(fetches.fetchall())


@runs(pages.html_paragraphs)
def test_html_paragraphs(result, paragraphs):
    assert_same_rows(result, [(*row[:2], row[-1]) for row in paragraphs])


@runs(pages.html_paragraphs_by_tag)
def test_html_paragraphs_by_tag(result, database):
    expected = [
        (page_id, index, text)
        for page_id, html in database.sql("SELECT page_id, html FROM pages").fetchall()
        for index, (_, _, text) in enumerate(
            brute_force.paragraphs(html, lambda element: element.tag == "article")
        )
    ]
    assert_same_rows(result, expected)


@runs(pages.html_words)
def test_html_words(result, articles):
    expected = [
        (page_id, *indexed_word)
        for page_id, html in articles.items()
        for indexed_word in enumerate(
            brute_force.words(brute_force.parse_html_tree(html).text(), lower=False)
        )
    ]
    assert_same_rows(result, expected)


@runs(pages.page_vocabulary)
def test_page_vocabulary(result, articles, newest_page_ids):
    word_counts, page_counts = Counter(), Counter()
    for page_id in newest_page_ids.values():
        words = brute_force.words(
            brute_force.parse_html_tree(articles[page_id]).text(("script", "style")),
            lower=False,
        )
        word_counts.update(words)
        page_counts.update(set(words))
    assert_same_rows(
        result, [(word, word_counts[word], page_counts[word]) for word in word_counts]
    )


@runs(pages.small_words_job)
def test_small_words_job(result, paragraphs):
    expected = [
        (*row[:2], *brute_force.small_word_stats(row[-1])) for row in paragraphs
    ]
    assert_same_rows(result, expected)


@runs(pages.small_words_by_section)
def test_small_words_by_section(result, paragraphs):
    sections = defaultdict(list)
    for page_id, _, section, heading, text in paragraphs:
        sections[page_id, section, heading].append(text)
    expected = [
        (*key, len(section_texts), *brute_force.small_word_stats(*section_texts))
        for key, section_texts in sections.items()
    ]
    assert_same_rows(result, expected)


@runs(streams.stream_page_small_words)
def test_stream_page_small_words(result, paragraphs, newest_page_ids):
    expected = []
    for url, page_id in newest_page_ids.items():
        page_texts = [row[-1] for row in paragraphs if row[0] == page_id]
        expected.append(
            (url, page_id, len(page_texts), *brute_force.small_word_stats(*page_texts))
        )
    assert_same_rows(result, expected)


@runs(texts.approx_frequent_words, "medium_dir")
def test_approx_frequent_words_are_within_error_bounds(result, medium_database):
    exact_counts = dict(medium_database.sql(texts.WORD_FREQUENCIES_SQL).fetchall())
    n_total = sum(exact_counts.values())
    assert set(result["word"].to_pylist()) >= {
        word for word, freq in exact_counts.items() if freq >= n_total / 1000
    }
    for word, approx_freq, total, is_stop_word in collect_rows(result):
        assert (
            exact_counts[word]
            >= n_total / 2000
            >= abs(approx_freq - exact_counts[word])
        )
        assert (total, is_stop_word) == (n_total, word in brute_force.SMALL_WORDS)


def test_find_frequent_words_returns_empty_for_corpus_without_words(spark):
    assert (
        find_frequent_words(
            table(spark, "documents", [(1, None), (2, "123")])
        ).collect()
        == []
    )


@runs(texts.approx_small_word_quantiles)
def test_approx_small_word_quantiles_are_within_rank_error_bounds(result, database):
    ratios_by_source = dict(database.sql(texts.PARAGRAPH_RATIOS_SQL).fetchall())
    rows = collect_rows(result)
    expected = [
        (source, pct, len(ratios))
        for source, ratios in ratios_by_source.items()
        for pct in (5, 25, 50, 75, 95)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for source, pct, n, ratio in rows:
        ranks = range(
            bisect.bisect_left(ratios_by_source[source], ratio) + 1,
            bisect.bisect_right(ratios_by_source[source], ratio) + 1,
        )
        assert any(abs(rank - n * pct / 100) <= n / 100 + 1 for rank in ranks)


def _assert_one_character_replaced(result, database):
    rows = collect_rows(result.select(["letter", "words", "changed"]))
    word_rows = database.sql(texts.WORD_ROWS_SQL).fetchall()
    assert_same_rows(
        [row[:2] for row in rows],
        [(letter, *row) for row in word_rows for letter in "aei"],
    )
    for letter, words, changed_words in rows:
        for word, result in zip(words, changed_words, strict=True):
            assert result in (
                {word.replace(character, letter) for character in word} or {""}
            )


@runs(texts.replace_letters)
def test_replace_letters_replaces_one_character_per_word(result, database):
    _assert_one_character_replaced(result, database)


@runs(texts.replace_letters_job)
def test_replace_letters_job_replaces_one_character_per_word(result, database):
    _assert_one_character_replaced(result, database)


def test_letter_sampling_is_uniform_and_independent_of_partitioning(spark):
    words_df = spark.range(400).withColumn("words", array_repeat(lit("wxyz"), 5))
    changed_rows = collect_rows(replace_letters(words_df, "a", row_id="id"))
    assert_same_rows(
        replace_letters(words_df.repartition(3), "a", row_id="id"), changed_rows
    )
    counts = Counter(word for *_, words in changed_rows for word in words)
    assert counts == {
        word: pytest.approx(500, abs=75) for word in ("axyz", "wayz", "wxaz", "wxya")
    }
