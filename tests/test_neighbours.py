"""Test word similarity searches against brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from reelwords.operators.components import connected_components
from reelwords.operators.neighbours import (
    find_approx_nearest_words,
    find_nearest_known_words,
    find_similar_word_pairs,
    find_word_families,
)
from reelwords.plans import spelling
from reelwords.sources.tables import create_local_dataframe
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    runs,
    settings,
    make_vocabulary_df,
)


def _dense_vocabulary(seed):
    """Generate word counts over a small alphabet so many words are similar, with lengths above and below the lane count."""
    rng = random.Random(seed)
    lengths = (rng.choice([1, 2, 3, 7, 8, 9, 17, 20]) for _ in range(400))
    return {
        "".join(rng.choices("ab\n\U0001d49c", [12, 2, 1, 1], k=length)): rng.randint(
            1, 3
        )
        for length in lengths
    }


def _is_hamming_distance_one(a, b):
    return len(a) == len(b) and brute_force.hamming(a, b) == 1


def _find_nearest_known_words(words, vocabulary, max_distance):
    for word in words:
        candidates = (other for other in vocabulary if len(other) == len(word))
        ranked = (
            (brute_force.hamming(word, other), -vocabulary[other], other)
            for other in candidates
        )
        distance, _, nearest = min(
            (entry for entry in ranked if entry[0] <= max_distance), default=(None,) * 3
        )
        yield word, nearest, distance


def test_similar_word_pairs(spark):
    vocabulary = {
        **_dense_vocabulary(1),
        "x" * 500: 1,
        "x" * 499 + "y": 2,
        "junk" * 50_000: 1,
    }
    expected = [
        (
            a,
            b,
            [x == y for x, y in zip(a, b)].index(False),
            vocabulary[a],
            vocabulary[b],
        )
        for a, b in combinations(sorted(vocabulary), 2)
        if _is_hamming_distance_one(a, b)
    ]
    assert_same_rows(
        find_similar_word_pairs(make_vocabulary_df(spark, vocabulary)), expected
    )


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_nearest_known_words(spark, max_distance):
    vocabulary = _dense_vocabulary(1)
    words = _dense_vocabulary(2)
    matches_df = find_nearest_known_words(
        make_vocabulary_df(spark, words),
        make_vocabulary_df(spark, vocabulary),
        max_distance,
    )
    assert_same_rows(
        matches_df, _find_nearest_known_words(words, vocabulary, max_distance)
    )


@runs(spelling.nearest_known_word)
def test_nearest_known_word_query_matches_brute_force(result, database):
    vocabulary = dict(database.sql(spelling.VOCABULARY_SQL).fetchall())
    words = {
        word
        for (line,) in database.sql("SELECT line FROM word_lines").fetchall()
        for word in line.split(";")
    }
    assert_same_rows(result, _find_nearest_known_words(words - {""}, vocabulary, 2))


@runs(spelling.approx_nearest_words, "medium_dir")
def test_approx_nearest_words_have_high_recall_for_close_matches(
    result, medium_database
):
    matches = {word: match for word, *match in collect_rows(result)}
    assert (
        matches.keys()
        == dict(medium_database.sql(spelling.VOCABULARY_SQL).fetchall()).keys()
    )
    words_by_length = defaultdict(list)
    for word, (neighbour, distance) in matches.items():
        words_by_length[len(word)].append(word)
        if (neighbour, distance) != (None, None):
            assert neighbour in matches and len(neighbour) == len(word)
            assert distance == brute_force.hamming(word, neighbour) > 0

    is_nearest = []
    for length, words in words_by_length.items():
        code_points = np.array([list(map(ord, word)) for word in words])
        distances = (code_points[:, None] != code_points).sum(axis=2)
        np.fill_diagonal(distances, length + 1)
        min_distances = zip(words, distances.min(axis=1))
        is_nearest += [
            matches[word][1] == min_distance
            for word, min_distance in min_distances
            if 3 * min_distance <= length
        ]
    assert np.mean(is_nearest) >= 0.97


def test_approx_nearest_words_do_not_depend_on_batches_or_partitions(spark):
    words_df = make_vocabulary_df(spark, _dense_vocabulary(1))
    expected = collect_rows(find_approx_nearest_words(words_df, n_orders=2, reach=3))
    with settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.shuffle.partitions": "5",
        },
    ):
        assert_same_rows(
            find_approx_nearest_words(
                words_df.repartition(4), n_orders=2, reach=3, stretch_rows=11
            ),
            expected,
        )


def test_word_families_match_brute_force_after_graph_contraction(spark):
    vocabulary = _dense_vocabulary(1)
    families_df = find_word_families(
        make_vocabulary_df(spark, vocabulary), max_task_edges=4
    ).select("word", "family")
    expected = brute_force.components(vocabulary, _is_hamming_distance_one)
    assert_same_rows(
        families_df, [(word, min(family)) for family in expected for word in family]
    )


@runs(spelling.word_families)
def test_word_families(result, database):
    vocabulary = dict(database.sql(spelling.VOCABULARY_SQL).fetchall())
    expected = [
        (word, min(family), len(family), sum(map(vocabulary.get, family)))
        for family in brute_force.components(vocabulary, _is_hamming_distance_one)
        for word in family
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "max_task_edges", [1_000, 12], ids=["in one step", "after contractions"]
)
def test_connected_components_handle_long_chains_and_hubs(spark, max_task_edges):
    chain = random.Random(1).sample(range(120), 120)
    edges = [
        *pairwise(chain),
        *((200, leaf) for leaf in range(201, 260)),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    edges_df = create_local_dataframe(
        spark, [(0, *edge) for edge in edges], "part int, a int, b int"
    )
    nodes_by_component = defaultdict(list)
    for node, component in sorted(
        collect_rows(connected_components(edges_df, max_task_edges))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(120)),
        list(range(200, 260)),
        [300, 301],
        [400],
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
