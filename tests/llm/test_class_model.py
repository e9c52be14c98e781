"""Tests for exchange clustering and class bigram model scoring."""

import math
import random
import zlib
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, length

from reelwords.llm import queries
from reelwords.llm.class_model import fit_class_model, score_documents
from reelwords.llm.exchange import (
    ExchangeConfig,
    aggregate_class_bigrams,
    run_exchange_clustering,
)
from reelwords.llm.token_blocks import TokenBlocks, decode_block_words
from reelwords.llm.tokens import END_TOKEN, hash_suffixes
from reelwords.sources.folders import ScratchSpace
from tests.helpers import assert_same_rows, runs
from tests.llm import brute_force
from tests.llm.corpora import documents, read_table_rows, with_conflicting_columns

WORDS_BY_ROLE = [
    [f"{role}{number}ing" for number in range(8)] for role in ("who", "does", "what")
]


def generate_sentences(seed, count):
    """Generate synthetic sentences in which each word follows the marker token for its role."""
    rng = random.Random(seed)
    return " ".join(
        f"mark{index} {rng.choice(words)}"
        for _ in range(count)
        for index, words in enumerate(WORDS_BY_ROLE)
    )


def log_likelihood(bigrams, classes, n_classes):
    joint = aggregate_class_bigrams(bigrams, classes, n_classes)
    return sum(n * math.log(n) for n in joint.flat if n) - 2 * sum(
        n * math.log(n) for n in joint.sum(axis=1) if n
    )


def test_exchange_clustering_converges_to_local_optimum():
    word_ids = np.random.default_rng(1).zipf(1.4, 4_000) % 25
    bigrams = np.zeros((25, 25))
    np.add.at(bigrams, (np.roll(word_ids, 1), word_ids), 1)
    classes = run_exchange_clustering(bigrams, 5)
    assert classes[0] == 0 and classes[1:].min() > 0
    for word_id, target in np.ndindex(24, 4):
        reassigned = np.where(np.arange(25) == word_id + 1, target + 1, classes)
        assert (
            log_likelihood(bigrams, reassigned, 5)
            <= log_likelihood(bigrams, classes, 5) + 1e-6
        )


TRAINING_ROWS = [
    *((key, generate_sentences(key, 10)) for key in range(40)),
    *[(40, "Rare É words")] * 2,
    (None, None),
    (41, " \t"),
]


@pytest.fixture(scope="module")
def model(spark):
    config = ExchangeConfig(n_classes=8, core_words=20, min_count=5)
    return fit_class_model(
        with_conflicting_columns(documents(spark, TRAINING_ROWS)),
        config,
        broadcast_words=6,
    )


def test_non_core_words_are_clustered_by_role(model):
    classes = {row.word: row.word_class for row in model.vocabulary.collect()}
    classes_by_role = [{classes[word] for word in words} for words in WORDS_BY_ROLE]
    assert sum(map(len, classes_by_role)) == len(set().union(*classes_by_role))


@pytest.mark.parametrize("broadcast_words", [0, 4, 1_000])
def test_scores_match_formula_for_any_broadcast_size(spark, model, broadcast_words):
    classes = {row.word: row.word_class for row in model.vocabulary.collect()}
    tokens = [
        token
        for _, text in TRAINING_ROWS
        for token in [*brute_force.split_lowercase_words(text), END_TOKEN]
    ]
    word_counts = Counter(tokens)
    class_counts = Counter(map(classes.get, tokens))
    class_sizes = Counter(classes.values())
    transitions = Counter(
        zip(map(classes.get, [END_TOKEN, *tokens]), map(classes.get, tokens))
    )

    def compute_score(text):
        log_prob, prev_class = 0.0, 0
        for token in [*brute_force.split_lowercase_words(text), END_TOKEN]:
            word_class = (
                classes[token]
                if token in classes
                else model.ending_classes[hash_suffixes(pa.array([token]))[0]]
            )
            emission = (
                (word_counts[token] + 0.5)
                / (class_counts[word_class] + 0.5 * (class_sizes[word_class] + 1))
                if token
                else 1
            )
            log_prob += math.log10(
                (transitions[prev_class, word_class] + 0.5)
                / (class_counts[prev_class] + 0.5 * 8)
                * emission
            )
            prev_class = word_class
        return log_prob

    rows = [
        (1, None),
        (2, ""),
        *[(3, "RARE é unseen\nwords")] * 2,
        (None, generate_sentences(99, 9_000)),
        (4, "x" * 99),
    ]
    baseline = brute_force.unigram_scores(
        [text for _, text in TRAINING_ROWS], [text for _, text in rows]
    )
    scored_df = score_documents(
        with_conflicting_columns(documents(spark, rows)), model, broadcast_words
    )
    assert_same_rows(
        scored_df.drop("perplexity"),
        [
            (key, *stats, compute_score(text))
            for (key, text), stats in zip(rows, baseline)
        ],
    )


def test_salted_join_preserves_scores_for_skewed_unknown_word(
    spark, model, no_broadcasts
):
    docs_df = documents(
        spark,
        [(key, f"{generate_sentences(key, 2)} {'unheard ' * 30}") for key in range(20)],
    )
    assert_same_rows(
        score_documents(docs_df, model, broadcast_words=0),
        score_documents(docs_df, model).collect(),
    )


def test_fit_reads_input_once_and_is_independent_of_partitioning(spark, model):
    rows_read = spark.sparkContext.accumulator(0)

    @arrow_udf("string")
    def count_reads(texts: pa.Array) -> pa.Array:
        rows_read.add(len(texts))
        return texts

    docs_df = (
        documents(spark, TRAINING_ROWS)
        .repartition(7)
        .withColumn("text", count_reads("text"))
    )
    refitted_model = fit_class_model(
        docs_df, ExchangeConfig(n_classes=8, core_words=20, min_count=5)
    )
    assert rows_read.value == len(TRAINING_ROWS)
    assert_same_rows(refitted_model.vocabulary, model.vocabulary)
    assert np.array_equal(refitted_model.transition_counts, model.transition_counts)


def input_size_bytes(df):
    return sum(Path(urlparse(file).path).stat().st_size for file in df.inputFiles())


@pytest.fixture(scope="module")
def long_tailed_rows():
    """Synthetic 5,000-word texts with Zipf-distributed words, so most distinct words are rare, as in real text."""
    ranks = np.random.default_rng(3).zipf(1.2, (20, 5_000)) % 10**8
    return [
        (key, " ".join(f"word{rank}" for rank in doc_ranks))
        for key, doc_ranks in enumerate(ranks)
    ]


def test_token_blocks_and_shuffle_payloads_are_smaller_than_raw_text(
    spark, long_tailed_rows
):
    text = " ".join(text for _, text in long_tailed_rows)
    with ScratchSpace() as scratch:
        blocks = TokenBlocks.store(
            documents(spark, long_tailed_rows).coalesce(1), scratch
        )
        pieces_df = blocks.pieces(
            lambda block: decode_block_words(block).select(["word", "n"])
        )
        assert pieces_df.select(F.sum(length("piece"))).first()[0] < 0.6 * sum(
            map(len, set(text.split()))
        )
        assert input_size_bytes(blocks.rows) < 0.4 * len(text)


def test_scoring_leaves_no_per_token_data_on_disk(spark, model, long_tailed_rows):
    scored_df = score_documents(documents(spark, long_tailed_rows), model)
    assert (
        input_size_bytes(scored_df)
        < 0.1 * scored_df.select(F.sum("n_tokens")).first()[0]
    )


def test_perplexity_depends_on_word_order(spark, model):
    text = generate_sentences(77, 20)
    docs_df = documents(spark, [(1, text), (2, " ".join(reversed(text.split())))])
    original_row, reversed_row = sorted(score_documents(docs_df, model).collect())
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.perplexity < 4 and reversed_row.perplexity > 100


@runs(queries.language_model_scores, "medium_dir")
def test_counts_match_brute_force_and_class_model_beats_unigram_on_holdout(
    result, medium_dir
):
    rows = read_table_rows(medium_dir, "documents")
    holdout_mask = [zlib.crc32(str(row["doc_id"]).encode()) % 5 == 1 for row in rows]
    training_texts = [
        row["text"] for row, held_out in zip(rows, holdout_mask) if not held_out
    ]
    baseline = brute_force.unigram_scores(training_texts, [row["text"] for row in rows])
    expected = [
        (row["doc_id"], held_out, *stats)
        for row, held_out, stats in zip(rows, holdout_mask, baseline)
    ]
    assert_same_rows(result.drop_columns(["score", "perplexity"]), expected)
    assert (
        np.mean(
            [
                row["score"] > row["base_score"]
                for row in result.to_pylist()
                if row["held_out"]
            ]
        )
        > 0.9
    )


def test_empty_tables(spark):
    model = fit_class_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).isEmpty()
    scored_row = score_documents(documents(spark, [(1, "all unknown")]), model).first()
    assert (
        scored_row[:5] == (1, 3, 0, 0, pytest.approx(0)) and -20 < scored_row.score < 0
    )
