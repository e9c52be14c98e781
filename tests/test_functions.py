"""Tests for column expressions and the helpers that run inside Spark tasks."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from reelwords.functions import spelling
from reelwords.functions.distance import Distance, hamming_distance, word_distance
from reelwords.functions.genres import most_frequent_genre
from reelwords.functions.markup import extract_paragraphs, page_text
from reelwords.functions.spelling import find_nearest_centers
from reelwords.functions.stats import phi_coefficient
from reelwords.functions.text import replace_letter, word_counts, split_words
from reelwords.sources.tables import create_local_dataframe
from tests import brute_force
from tests.helpers import assert_same_rows

WORD_LIST_STRATEGY = st.lists(
    st.text("abc\0é\U0001d49c", min_size=1, max_size=40), min_size=1, max_size=8
)
MARKUP_FRAGMENTS = [
    " ",
    *"< > </ <!-- --> = ' \" &amp &# ; p h2 div script id x <p> </p> <b> <h2>".split(),
]


def test_word_distances_match_known_values(spark):
    examples = [
        ("an", "banana", None, 1.2, 0, 4),
        ("banana", "an", None, 1.2, 0, 4),
        ("potato", "tomato", 2, 2.0, 2, 2),
        ("The", "the", 1, 1.0, 1, 1),
        ("same", "same", 0, 0.0, 0, 0),
        ("cat", "cats", None, 1.5, 0, 1),
        ("cat", "scat", None, 1.5, 1, 1),
        ("a", "xyz", None, 1.0, 0, 3),
        ("abc", "xyzxyz", None, 3.0, 2, 6),
        ("\U0001d49cb", "ab", 1, 1.0, 1, 1),
        ("", "", None, None, None, None),
        ("a", None, None, None, None, None),
    ]
    pairs = create_local_dataframe(spark, examples, "a string, b string")
    distances = (
        word_distance("a", "b", method).alias(method.value) for method in Distance
    )
    assert_same_rows(
        pairs.select("a", "b", hamming_distance("a", "b"), *distances), examples
    )


def test_tokenization_splits_only_on_spaces_and_strips_non_letters(spark):
    examples = [
        ("The cat and the dog.", ["the", "cat", "and", "the", "dog"], (5, 3)),
        ("In 2015, a café's sci-fi", ["in", "a", "cafés", "scifi"], (4, 2)),
        ("one\nthe  end\u00a0on", ["onethe", "endon"], (2, 0)),
        ("İN ΟΔΟΣ", ["in", "οδος"], (2, 1)),
        ("123 !!", [], (0, 0)),
        (None, [], (0, 0)),
    ]
    texts = create_local_dataframe(spark, examples, "text string")
    assert_same_rows(
        texts.select("text", split_words("text"), word_counts("text")), examples
    )


def test_replace_letter_replaces_all_occurrences_of_selected_character(spark):
    examples = [
        ("banana", 0, "eanana"),
        ("banana", -1, "benene"),
        ("banana", 8, "baeaea"),
        ("Aa", 0, "ea"),
        ("\U0001f331.\U0001f331", 2, "e.e"),
        ("", 5, ""),
    ]
    words = create_local_dataframe(spark, examples, "word string, draw bigint")
    assert_same_rows(
        words.select("*", replace_letter(words.word, words.draw, lit("e"))), examples
    )


def test_most_frequent_genre_breaks_ties_lexicographically(spark):
    examples = [
        ("War|Drama", "Drama"),
        ("War|Drama|War", "War"),
        ("drama|War", "War"),
        ("||", None),
        (None, None),
    ]
    movies = create_local_dataframe(spark, examples, "genres string")
    assert_same_rows(movies.select("genres", most_frequent_genre("genres")), examples)


def test_phi_is_exact_for_large_counts_and_null_for_constants(spark):
    large_count = 10**17
    examples = [
        (6, 5, 3, 3, 5**-0.5),
        (6 * large_count, 5 * large_count, 3 * large_count, 3 * large_count, 5**-0.5),
        (large_count, large_count - 1, large_count - 1, large_count - 1, 1.0),
        (4, 4, 2, 2, None),
        (0, 0, 0, 0, None),
    ]
    counts = create_local_dataframe(
        spark, examples, "n bigint, x bigint, y bigint, both bigint"
    )
    assert_same_rows(
        counts.select("*", phi_coefficient("n", "x", "y", "both")), examples
    )


@settings(deadline=None, database=None)
@given(
    words=WORD_LIST_STRATEGY,
    centers=WORD_LIST_STRATEGY,
    method=st.sampled_from(Distance),
)
def test_nearest_centers_match_brute_force(words, centers, method):
    nearest, distances = find_nearest_centers(words, centers, method)
    for word, index, distance in zip(words, nearest, distances):
        assert index == brute_force.nearest_center(
            word, dict(enumerate(centers)), method
        )
        assert distance == float(brute_force.distance(word, centers[index], method))


@pytest.mark.parametrize("method", Distance)
def test_nearest_centers_do_not_depend_on_tile_size(monkeypatch, method):
    words = [f"{n * n:b}" for n in range(200)]
    centers = ["101", "0110", "101", "1" * 300, "001"]
    expected = find_nearest_centers(words, centers, method)
    monkeypatch.setattr(spelling, "_TILE_LETTERS", 50)
    monkeypatch.setattr(spelling, "_TILE_CENTERS", 2)
    assert np.array_equal(expected, find_nearest_centers(words, centers, method))


# The malformed HTML below is synthetic test data.
@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a<p>b</p>c", ["a", "b"]),
        ("<p></p><p> </p>", ["", " "]),
        ("<p>a<b>b<div>c</div>d</p>", ["ab"]),
        ("<div><p>a</div>b", ["a"]),
        ("<p>a</div></b>b</p>", ["ab"]),
        ("<p>a<br>b<BR/>c<img src=x>d<hr>e", ["abcd"]),
        ("<pre>a</pre><picture>b</picture><P\nCLASS=x>c", ["c"]),
        ("<p><a title='x > <p>y' href=\"'\">a</a>", ["a"]),
        ("<p>a<!-- <p>b -->c<!-- cut off <p>d", ["ac"]),
        ("<script>x = '<p>a</p>'</SCRIPT ><p>b", ["b"]),
        (
            "<p>1 < 2 &lt;p&gt; &amp;amp; &#xF6;&nbsp;& &am<i>p;",
            ["1 < 2 <p> &amp; ö\u00a0& &amp;"],
        ),
        ('<p>cut <a href="off>in', ["cut "]),
    ],
)
def test_paragraph_extraction_rules(html, texts):
    assert [text for _, _, text in extract_paragraphs(html)] == texts


def test_container_is_first_match_and_ends_at_matching_end_tag():
    html = "<p>0<div data-id=main><p>1</div><div class=x ID='main'><div><p>2</div><p>3</div><div id=main><p>4"
    assert [text for _, _, text in extract_paragraphs(html, "#main")] == ["2", "3"]
    assert [text for _, _, text in extract_paragraphs(html, "DIV")] == ["1"]
    assert extract_paragraphs(html, "#MAIN") == []


def test_section_index_counts_all_preceding_h2_headings():
    html = "<p>a<h2>Empty</h2><h2>\n <span>B</span>\u00a0</h2><h3>C</h3><p>b"
    assert extract_paragraphs(html) == [(0, None, "a"), (2, "B\u00a0", "b")]


def test_page_text_keeps_raw_script_and_style_content_unless_excluded():
    html = "<!doctype html><title>T&amp;</title><style>a>b</style><script>&amp;</script><!--c--><b>x</b>"
    assert page_text(html) == "T&a>b&amp;x"
    assert page_text(html, ("script", "style")) == "T&x"


def test_page_text_can_exclude_nested_and_unclosed_elements():
    assert (
        page_text("a<nav>b<nav>c</nav>d</nav>e<div><NAV>f</div>g</nav>h", ["nav"])
        == "aegh"
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=30).map("".join))
def test_paragraphs_are_substrings_of_page_text_for_arbitrary_markup(html):
    assert all(text in page_text(html) for _, _, text in extract_paragraphs(html))


def test_parses_deep_nesting_and_many_unmatched_end_tags():
    html = "<span>" * 50_000 + "</b>" * 50_000 + "<p>end"
    assert extract_paragraphs(html) == [(0, None, "end")]


def test_oversized_numeric_entity_decodes_to_replacement_character():
    assert page_text("a&#" + "9" * 5_000 + ";b") == "a\ufffdb"


def test_nearest_center_search_stops_early_at_zero_distance(monkeypatch):
    distance_fn = spelling._DISTANCE_MATRIX_FUNCTIONS[Distance.HALVING]
    n_pairs = []

    def counting_distance_fn(words, centers):
        n_pairs.append(len(words) * len(centers.lengths))
        return distance_fn(words, centers)

    monkeypatch.setitem(
        spelling._DISTANCE_MATRIX_FUNCTIONS, Distance.HALVING, counting_distance_fn
    )
    words = [*(f"word{n}" for n in range(99)), "z"]
    centers = [*["a"] * 3_000, "z"]
    nearest, distances = find_nearest_centers(words, centers, Distance.HALVING)
    assert nearest.tolist() == [0] * 99 + [3_000] and not distances.any()
    assert sum(n_pairs) < len(words) * len(centers) / 20


@pytest.mark.parametrize("gap", [0, 5, 6, 13, 14, 29, 30, 59, 60, 61, 200])
def test_halving_distances_are_exact_for_any_length_difference(gap):
    short_word = "abcabc"
    long_word = ("xabcxbcab" * 30)[: 6 + gap]
    for word, center in ((short_word, long_word), (long_word, short_word)):
        distances = find_nearest_centers([word], [center], Distance.HALVING)[1]
        assert distances.tolist() == [brute_force.distance(word, center, "halving")]
