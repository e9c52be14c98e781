"""Tests for LSH probe order and for the recall and exactness of nearest-neighbour search."""

import itertools
from operator import itemgetter

import numpy as np
import pytest

from reelwords.llm import queries
from reelwords.llm.stable_hashing import StableHashes
from reelwords.llm.vector_search import (
    IndexConfig,
    build_index,
    find_exact_neighbours,
    find_nearest_neighbours,
)
from reelwords.sources.tables import create_local_dataframe
from tests.helpers import assert_same_rows, collect_rows, runs
from tests.llm.brute_force import top_k_by_inner_product
from tests.llm.corpora import read_table_rows, with_conflicting_columns


def embeddings(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id bigint, embedding array<float>")


def to_ranked_rows(neighbours_by_query):
    return [
        (query, rank, *entry)
        for query, entries in neighbours_by_query.items()
        for rank, entry in enumerate(entries, 1)
    ]


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual}
        & {(row[0], row[2]) for row in to_ranked_rows(expected)}
    ) / len(to_ranked_rows(expected))


def test_probes_are_ordered_by_distance_from_query():
    hashes = StableHashes.draw((2, 3), dimension=4, width=1.0, max_norm=1.0, seed=1)
    query = np.full(4, 0.5)
    scored_probes = []
    for table, position in enumerate(
        hashes.directions[:, :, :4] @ query + hashes.shifts
    ):
        for steps in itertools.product((-1, 0, 1), repeat=3):
            squared_distance = sum(
                {-1: offset, 0: 0, 1: 1 - offset}[step] ** 2
                for step, offset in zip(steps, position % 1)
            )
            scored_probes.append(
                (
                    squared_distance,
                    (np.floor(position).astype(int) + steps) @ hashes.multipliers[table]
                    + table,
                )
            )
    assert hashes.probes(query[None], 30)[0].tolist() == [
        key for _, key in sorted(scored_probes, key=itemgetter(0))[:30]
    ]


@runs(queries.embedding_neighbours, "medium_dir")
def test_search_meets_recall_target_and_ranks_by_exact_score(result, medium_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(medium_dir, "embeddings")
    }
    full_rankings = top_k_by_inner_product(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], len(vectors)
    )
    actual = collect_rows(result)
    assert (
        recall(
            actual, {query: entries[:20] for query, entries in full_rankings.items()}
        )
        >= 0.9
    )
    pairs = {(row[0], row[2]) for row in actual}
    reranked = {
        query: [entry for entry in entries if (query, entry[0]) in pairs]
        for query, entries in full_rankings.items()
    }
    assert_same_rows(actual, to_ranked_rows(reranked))
    assert len(actual) == 20 * len(full_rankings)


def test_search_handles_varying_norms_skew_and_grid_partitioned_cells(
    spark, no_broadcasts
):
    rng = np.random.default_rng(2)
    matrix = (rng.normal(size=(600, 8)) * rng.lognormal(0, 0.5, (600, 1))).astype(
        np.float32
    )
    matrix[::3] = 3 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = embeddings(spark, vectors.items())
    index = build_index(embeddings_df, IndexConfig(k=5))
    queries_df = embeddings_df.filter("vec_id < 100")
    expected = top_k_by_inner_product(vectors, range(100), 5)
    actual = collect_rows(find_nearest_neighbours(index, queries_df, k=5))
    assert index.sample_recall >= 0.9 and recall(actual, expected) >= 0.9
    assert_same_rows(
        find_nearest_neighbours(index, queries_df, k=5, cell_components=8 * 30), actual
    )
    assert_same_rows(
        find_exact_neighbours(index, queries_df, k=5), to_ranked_rows(expected)
    )


def test_ignores_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_vectors = {1: [1, 0], 2: [2, 0], 3: [2, 0], 4: [-1, 0], 5: [0, 1e30]}
    invalid_rows = [
        (6, None),
        (7, [0, 0]),
        (8, [1, None]),
        (9, [1, float("nan")]),
        (10, [float("-inf"), 1]),
    ]
    invalid_rows += [(11, []), (12, [1]), (None, [1, 1])]
    embeddings_df = with_conflicting_columns(
        embeddings(spark, [*valid_vectors.items(), (1, [1, 0]), *invalid_rows])
    )
    expected = top_k_by_inner_product(valid_vectors, valid_vectors, 20)
    assert_same_rows(
        find_nearest_neighbours(build_index(embeddings_df), embeddings_df),
        to_ranked_rows(expected),
    )


@pytest.mark.parametrize("rows", [[], [(1, [1, 2])]])
def test_fewer_than_two_vectors_have_no_neighbours(spark, rows):
    embeddings_df = embeddings(spark, rows)
    assert find_nearest_neighbours(build_index(embeddings_df), embeddings_df).isEmpty()
