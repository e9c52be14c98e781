"""Tests for the predefined queries against hand-computed results on small tables. All rows are synthetic."""

import pytest

from reelwords.plans import (
    clustering,
    correlations,
    genres,
    rankings,
    ratings,
    raw_files,
    spelling,
    texts,
)
from reelwords.sources.tables import table_path
from tests.helpers import assert_same_rows, table

INPUT_TABLES = {
    "viewers": [(1, "F", 25, 4), (2, "M", 25, 7), (3, "M", 35, 7), (4, "x", 2, 21)],
    "movies": [
        (10, "Up (2009)", "War|Drama"),
        (20, " up  (2009)", "War"),
        (30, "Down", "war"),
    ],
    "ratings": [
        (1, 10, 5),
        (1, 10, 3),
        (2, 20, 1),
        (3, 20, None),
        (9, 10, 2),
        (1, 99, 6),
    ],
    "rating_lines": [
        (1, "1::10::5::0"),
        (2, "1::11::5::0"),
        (3, "2::010::5::0"),
        (4, "1::10::4.5::0"),
    ],
    "movie_lines": [(1, "10::Up::War"), (2, "+10::Again::War"), (3, "11::A::B::War")],
    "user_lines": [(1, "1::F::25::4::007"), (2, "")],
    "word_list": [
        (1, "Pets", "cat"),
        (2, "Pets", "cot"),
        (3, "Beds", "cot"),
        (4, "Pets", "dog"),
        (5, None, "dogs"),
    ],
    "start_centers": [(0, "cat"), (1, "dog"), (2, "cat")],
    "word_pairs": [
        (1, "an", "banana"),
        (2, "banana", "xy"),
        (3, "cat", "cot"),
        (4, "", "a"),
    ],
    "documents": [(1, "The cat and the \ndog", "en"), (2, "42", None)],
}

EXPECTED_ROWS = {
    raw_files.validate_rating_files: [
        ("ratings", 2, "1::11::5::0", "unknown_movie"),
        ("ratings", 3, "2::010::5::0", "unknown_user"),
        ("ratings", 4, "1::10::4.5::0", "not_integer"),
        ("movies", 2, "+10::Again::War", "repeated_id"),
        ("movies", 3, "11::A::B::War", "field_count"),
        ("users", 2, "", "field_count"),
    ],
    ratings.ratings_integrity_audit: [
        *[
            ("unknown_movie", 6, 1),
            ("unknown_user", 6, 1),
            ("bad_rating", 6, 2),
            ("repeated_pair", 6, 1),
        ],
        *[("unrated_movie", 3, 1), ("bad_title", 3, 1), ("bad_genres", 3, 1)],
        *[
            ("few_ratings", 4, 4),
            ("bad_gender", 4, 1),
            ("bad_age", 4, 1),
            ("bad_occupation", 4, 1),
        ],
    ],
    ratings.duplicate_movie_entries: [(10, 10, 2, 3, 5), (20, 10, 2, 2, 5)],
    ratings.cohort_views_cube: [
        *[
            (0, "F", 25, 4, 2, 1, 1, 4.0),
            (0, "M", 25, 7, 1, 1, 1, 1.0),
            (0, "M", 35, 7, 1, 1, 1, None),
        ],
        *[
            (1, "F", 25, None, 2, 1, 1, 4.0),
            (1, "M", 25, None, 1, 1, 1, 1.0),
            (1, "M", 35, None, 1, 1, 1, None),
        ],
        *[(2, "F", None, 4, 2, 1, 1, 4.0), (2, "M", None, 7, 2, 2, 1, 1.0)],
        *[(3, "F", None, None, 2, 1, 1, 4.0), (3, "M", None, None, 2, 2, 1, 1.0)],
        *[
            (4, None, 25, 4, 2, 1, 1, 4.0),
            (4, None, 25, 7, 1, 1, 1, 1.0),
            (4, None, 35, 7, 1, 1, 1, None),
        ],
        *[(5, None, 25, None, 3, 2, 2, 3.0), (5, None, 35, None, 1, 1, 1, None)],
        *[(6, None, None, 4, 2, 1, 1, 4.0), (6, None, None, 7, 2, 2, 1, 1.0)],
        (7, None, None, None, 4, 3, 2, 3.0),
    ],
    rankings.top_movies_by_genre: [
        (25, "Drama", 1, 10, "Up (2009)", 2, 4.0),
        (25, "War", 1, 10, "Up (2009)", 2, 4.0),
        (25, "War", 2, 20, " up  (2009)", 1, 1.0),
    ],
    rankings.top_movies_damped: [
        (25, 1, "Up (2009)", 2, 4.0, 68 / 22),
        (25, 2, " up  (2009)", 1, 1.0, 61 / 21),
    ],
    genres.genre_lift_by_occupation: [
        (4, "Drama", 2, 0.5, 1.5, 4.0),
        (4, "War", 2, 0.5, 0.75, 4.0),
        (7, "War", 2, 1.0, 1.5, 1.0),
    ],
    correlations.occupation_movie_correlation: [
        (4, 10, 1, 1, 1, 1.0),
        (7, 20, 2, 2, 2, 1.0),
    ],
    correlations.demographic_genre_correlation: [
        *[("gender", "F", "Drama", 3, 1, 1.0), ("gender", "F", "War", 3, 0, -1.0)],
        *[("gender", "M", "Drama", 3, 0, -1.0), ("gender", "M", "War", 3, 2, 1.0)],
        *[("age", "25", "Drama", 3, 1, 0.5), ("age", "25", "War", 3, 1, -0.5)],
        *[("age", "35", "Drama", 3, 0, -0.5), ("age", "35", "War", 3, 1, 0.5)],
    ],
    # Center "cat" moves to "cot" (distance 1); "dog" moves to "dogs" (0 and 3 mismatches at its two offsets, mean 1.5).
    clustering.center_shift: [(3, 2, (1 + 1.5) / 3)],
    clustering.cluster_quality: [
        (0, "cat", 2, 3, 0.6, 2 / 3, 3.0, ["cot", "cat"]),
        (1, "dog", 2, 2, 0.4, 0.75, 3.5, ["dog", "dogs"]),
        (2, "cat", 0, 0, 0.0, None, None, []),
    ],
    clustering.cluster_heading_agreement: [
        (0, 3, "Pets", 2 / 3, 8 / 9),
        (1, 1, "Pets", 1.0, 4 / 3),
    ],
    spelling.distance_length_bias: [(2, 6, 2, 1.6, 5.0), (3, 3, 1, 1.0, 1.0)],
    texts.small_word_histogram: [("en", 15, 1, 0.5), ("en", 0, 1, 0.5)],
    texts.small_word_distribution: [
        *[(1, "the", 2, 0.4), (1, "and", 1, 0.2)],
        *((1, word, 0, 0.0) for word in ("or", "a", "an", "at", "on", "in")),
        *(
            (2, word, 0, None)
            for word in ("and", "or", "the", "a", "an", "at", "on", "in")
        ),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("worked"))
    for table_name, rows in INPUT_TABLES.items():
        table(spark, table_name, rows).write.parquet(table_path(path, table_name))
    return path


@pytest.mark.parametrize("query", EXPECTED_ROWS, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, folder, query):
    assert_same_rows(query(spark, folder), EXPECTED_ROWS[query])
