"""Tests for language identification with bit-sliced Bloom filters."""

import random

import numpy as np
import pytest

from reelwords.llm import queries
from reelwords.llm.language_id import fit_language_filters, identify_languages
from tests.helpers import assert_same_rows, get_query_plan, runs
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)


def random_text_in_language(language_id, seed, n_words):
    """Generate random words from a four-character alphabet unique to the given synthetic language."""
    rng = random.Random(seed)
    alphabet = [chr(0x4E00 + 4 * language_id + offset) for offset in range(4)]
    return " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(n_words))


@runs(queries.language_predictions, "medium_dir")
def test_predicts_language_of_held_out_documents(result, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_dir, "documents")
    }
    held_out = [row for row in result.to_pylist() if row["held_out"]]
    assert len(result) == len(labels) and 0.2 < len(held_out) / len(labels) < 0.3
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out]) >= 0.98
    )
    assert all(0 <= score <= 1 for score in result["score"].to_pylist())


def test_supports_more_languages_than_bits_per_byte(spark):
    filters = fit_language_filters(
        documents(
            spark,
            [
                (key, random_text_in_language(key, 1, 900), f"l{key:02}")
                for key in range(11)
            ],
        )
    )
    predictions_df = identify_languages(
        documents(
            spark, [(key, random_text_in_language(key, 2, 9)) for key in range(11)]
        ),
        filters,
    )
    high_confidence_df = predictions_df.filter("score > 0.9").select(
        "doc_id", "lang_pred"
    )
    assert_same_rows(high_confidence_df, [(key, f"l{key:02}") for key in range(11)])
    assert "Exchange" not in get_query_plan(predictions_df)


def test_prediction_corrects_for_saturated_filter_false_positives(spark):
    training_df = documents(
        spark,
        [
            (1, random_text(1, 3_500), "crowded"),
            (2, random_text_in_language(0, 1, 900), "sparse"),
        ],
    )
    filters = fit_language_filters(training_df, max_bytes=1 << 15)
    unseen_text = random_text(2, 400).translate(
        {codepoint: codepoint + 0x3CF for codepoint in range(ord("a"), ord("z") + 1)}
    )
    text = f"{unseen_text} {random_text_in_language(0, 2, 300)}"
    [hits], _ = filters.popcounts([text])
    assert filters.planes.nbytes == 1 << 15 and hits[0] > hits[1]
    [false_positives], [n_grams] = filters.popcounts([unseen_text])
    assert false_positives[0] / n_grams == pytest.approx(
        filters.false_positive_rates()[0], abs=0.03
    )
    assert (
        identify_languages(documents(spark, [(1, text)]), filters).first().lang_pred
        == "sparse"
    )


def test_edge_case_rows(spark):
    training_rows = [
        *[(1, "the cat and a hat", "en")] * 2,
        (None, "der Hund", "de"),
        (2, "der Hund", "at"),
        (3, "zzz"),
    ]
    filters = fit_language_filters(
        with_conflicting_columns(documents(spark, [*training_rows, (4, None, "xx")]))
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 -- ²³"),
        *[(4, "THE CAT")] * 2,
        (None, "der hund"),
    ]
    rows += [(5, "a"), (6, "hat " * 90_000)]
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows)), filters
    ).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "en",
        "en",
        "at",
        "en",
        "en",
    ]
    assert [row.score for row in predictions[:4]] == [
        0,
        0,
        0,
        1,
    ] and conflicting_columns_preserved(predictions)


def test_empty_tables(spark):
    filters = fit_language_filters(documents(spark, []))
    assert identify_languages(documents(spark, []), filters).isEmpty()
    assert identify_languages(documents(spark, [(1, "text")]), filters).first()[
        -2:
    ] == ("und", 0)
