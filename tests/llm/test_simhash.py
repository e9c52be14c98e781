"""Tests for SimHash fingerprints, covering masks and near-duplicate connected components."""

import itertools
import random

import pytest

from reelwords.llm import queries
from reelwords.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicate_components,
)
from reelwords.sources.tables import create_local_dataframe
from tests.helpers import assert_same_rows, collect_rows, runs
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

LONG_TEXT = random_text(1, 70_000)
EDGE_CASE_ROWS = [
    *[(1, "One two THREE four")] * 2,
    (2, "one\ttwo three\x0bfour "),
    (None, "one two three four"),
    (None, "only without an id"),
    (3, None),
    (4, ""),
    (5, " \n"),
    (6, "É x"),
    (6, "é x"),
    (7, LONG_TEXT),
    (8, LONG_TEXT + " more"),
]


def expected_clusters(rows):
    fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text in rows]
    for component in brute_force.hamming_connected_components(
        [value for _, value in fingerprints], 2
    ):
        members = [entry for entry in fingerprints if entry[1] in component]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((doc_id, f"{value:016x}", min_doc_id) for doc_id, value in members)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for bits in itertools.combinations(range(64), radius):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


@pytest.mark.parametrize("max_bucket", [10, 4_096])
def test_splitting_oversized_buckets_preserves_components(spark, max_bucket):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(4)]
    fingerprints = {
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(44, 64), 4))
        for _ in range(900)
    }
    fingerprints_df = create_local_dataframe(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint bigint",
    )
    actual = {}
    for value, component_id in collect_rows(
        find_fingerprint_components(fingerprints_df, max_bucket=max_bucket)
    ):
        actual.setdefault(component_id, []).append(value % 2**64)
    expected = [
        component
        for component in brute_force.hamming_connected_components(fingerprints, 2)
        if len(component) > 1
    ]
    assert len(expected) > len(centres)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


@runs(queries.near_duplicate_components)
def test_components_match_brute_force(result, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert_same_rows(result, expected_clusters(rows))


def test_assigns_component_to_each_edge_case_row(spark):
    components = collect_rows(
        find_near_duplicate_components(
            with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
        )
    )
    assert_same_rows(
        [
            (doc_id, f"{value % 2**64:016x}", component_id)
            for doc_id, value, component_id in components
        ],
        expected_clusters(EDGE_CASE_ROWS),
    )


def test_deduplication_keeps_one_row_per_component(spark, no_broadcasts):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated = drop_near_duplicates(docs).collect()
    expected = [
        EDGE_CASE_ROWS[0],
        (None, "only without an id"),
        (3, None),
        (6, "É x"),
        (6, "é x"),
        (7, LONG_TEXT),
    ]
    assert_same_rows([row[:2] for row in deduplicated], expected)
    assert (
        conflicting_columns_preserved(deduplicated)
        and list(deduplicated[0].asDict()) == docs.columns
    )


def test_empty_input_has_no_components(spark):
    assert find_near_duplicate_components(documents(spark, [])).isEmpty()
