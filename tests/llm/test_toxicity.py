"""Tests for the lexicon automaton and the toxicity model. The insulting sentences are synthetic test data."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelwords.llm import queries
from reelwords.llm.lexicon import LexiconAutomaton
from reelwords.llm.toxicity import fit_toxicity_model, score_toxicity
from reelwords.llm.words import TokenizedTexts
from reelwords.sources.tables import create_local_dataframe
from tests.helpers import get_query_plan, runs
from tests.llm.brute_force import edit_distance
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

INSULTS = ("nitwit", "blockhead", "dunce")
WORD_STRATEGY = st.text("abé", min_size=1, max_size=10)


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, toxic int")


def scores(spark, model, texts):
    return [
        row.score
        for row in score_toxicity(
            documents(spark, list(enumerate(texts))), model
        ).collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    toxic = [
        f"{random_text(seed, 20)} {INSULTS[seed % 3]} {random_text(-seed, 5)}"
        for seed in range(1, 61)
    ]
    duplicates = ["nitwit with a bystander and a lamppost"] * 30
    clean = [
        f"{random_text(seed, 20)} {'dance' if seed % 50 == 0 else ''}"
        for seed in range(100, 600)
    ]
    texts = [*toxic, *duplicates, *clean, None]
    label_rows = [
        (doc_id, int(doc_id < len(toxic + duplicates))) for doc_id in range(len(texts))
    ] + [(None, 1), (300, None), (0, 0)]
    return fit_toxicity_model(
        with_conflicting_columns(documents(spark, [*enumerate(texts)] * 2)),
        labels(spark, label_rows),
    )


@given(
    st.lists(WORD_STRATEGY, max_size=6),
    st.lists(st.text("abéz", min_size=1, max_size=11)),
    st.integers(0, 2),
)
def test_automaton_finds_nearest_term_within_edit_distance_limit(
    terms, words, max_edits
):
    expected = []
    for position, word in enumerate(words):
        distances = [
            (edit_distance(word, term), term_id) for term_id, term in enumerate(terms)
        ]
        candidates = [
            (edits, term_id)
            for edits, term_id in distances
            if edits <= min(max_edits, len(terms[term_id]) // 4)
        ]
        expected += [(position, *min(candidates)[::-1])] if candidates else []
    assert (
        list(
            zip(
                *LexiconAutomaton(terms, max_edits).match(
                    TokenizedTexts([" ".join(words)])
                )
            )
        )
        == expected
    )


def test_lexicon_includes_insults_but_not_cooccurring_words(model):
    assert set(model.terms) == set(INSULTS)
    assert model.harmless == {"dance"}


def fit_model_with_toxic_texts(spark, extra_texts):
    toxic = [
        f"{random_text(seed, 20)} {INSULTS[seed % 3]}" for seed in range(1, 61)
    ] + extra_texts
    texts = toxic + [random_text(seed, 20) for seed in range(100, 600)]
    label_rows = [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))]
    return fit_toxicity_model(
        documents(spark, list(enumerate(texts))), labels(spark, label_rows)
    )


@pytest.mark.parametrize("ending", ["", " {}"], ids=["exact", "near"])
def test_duplicates_of_long_toxic_text_do_not_displace_lexicon_terms(spark, ending):
    long_text = random_text(9_000, 3_000)
    model = fit_model_with_toxic_texts(
        spark, [f"{long_text} nitwit{ending.format(i)}" for i in range(300)]
    )
    assert set(model.terms) == set(INSULTS)
    assert [score >= 0.7 for score in scores(spark, model, [*INSULTS, long_text])] == [
        True,
        True,
        True,
        False,
    ]


def test_duplicate_training_texts_count_once(spark):
    baseline, with_duplicates = (
        fit_model_with_toxic_texts(spark, ["a bystander and a lamppost"] * n_copies)
        for n_copies in (1, 300)
    )
    assert (with_duplicates.terms, with_duplicates.bias) == (
        baseline.terms,
        baseline.bias,
    )
    assert with_duplicates.term_weights.tolist() == baseline.term_weights.tolist()


def test_flags_misspelled_terms_but_not_similar_benign_words(spark, model):
    assert (
        min(
            scores(
                spark,
                model,
                ["you n1twit", "what a BLOKHED!", "such a duunce", "dunce"],
            )
        )
        >= 0.7
    )
    assert (
        max(scores(spark, model, ["you dance well", "a bystander and a lamppost"]))
        < 0.1
    )


def test_quoted_insults_score_lower_than_direct_abuse(spark, model):
    quoted_texts = [
        'The review said "what a nitwit" and moved on.',
        "Das Wort „nitwit“ ist alt.",
        "> you dunce\nBe civil.",
    ]
    abusive_texts = [
        '"Hello," you nitwit, "goodbye."',
        "It's the boys' fault, you dunce, isn't it",
        "> hi\nblockhead!",
    ]
    assert max(scores(spark, model, quoted_texts)) < 0.3
    assert min(scores(spark, model, abusive_texts)) >= 0.7


@runs(queries.toxicity_scores, "medium_dir")
def test_predicts_held_out_labels(result, medium_dir):
    ground_truth = {row["doc_id"]: row for row in read_table_rows(medium_dir, "labels")}
    held_out = [
        row | ground_truth[row["doc_id"]]
        for row in result.to_pylist()
        if row["held_out"] and row["doc_id"] in ground_truth
    ]
    assert np.mean([row["predicted"] == row["toxic"] for row in held_out]) >= 0.97
    assert np.mean([row["predicted"] for row in held_out if not row["toxic"]]) <= 0.02
    # Some garbled documents are labelled toxic although no abusive word is left in them.
    assert (
        np.mean(
            [row["predicted"] for row in held_out if row["toxic"] and row["quality"]]
        )
        >= 0.9
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in result.to_pylist())


def test_scoring_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "nitwit")] * 2,
        (None, random_text(7_000, 60_000) + " blockhead"),
    ]
    scored = score_toxicity(with_conflicting_columns(documents(spark, rows)), model)
    assert [row.score >= 0.7 for row in scored.collect()] == [
        False,
        False,
        True,
        True,
        True,
    ]
    assert conflicting_columns_preserved(
        scored.collect()
    ) and "Exchange" not in get_query_plan(scored)
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_model_without_labels_flags_only_known_terms(spark):
    model = fit_toxicity_model(
        documents(spark, []), labels(spark, []), known_terms=["Nitwit"]
    )
    assert [
        score >= 0.7 for score in scores(spark, model, ["you nitwitt", "you dunce"])
    ] == [True, False]
