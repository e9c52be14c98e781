"""Tests for suffix sorting by bucket-pointer refinement and for byte-level substring deduplication."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelwords.llm import queries
from reelwords.llm.substring_dedup import remove_repeated_substrings, sort_suffixes
from tests.helpers import assert_same_rows, runs
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)


def assert_matches_brute_force(result, rows, length):
    expected = brute_force.remove_duplicate_substrings(
        [text for _, text in rows], length
    )
    actual = [
        (row.doc_id, row.kept_bytes, list(map(tuple, row.removed_spans)))
        for row in result
    ]
    assert_same_rows(
        actual, [(doc_id, *outcome) for (doc_id, _), outcome in zip(rows, expected)]
    )


@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"a" * 17]), max_size=12
    ),
    st.integers(1, 70),
)
def test_refinement_sorts_suffixes_to_given_depth(parts, depth):
    data = b"".join(parts)
    prefixes = [
        data[start : start + depth].ljust(depth, b"\0") for start in range(len(data))
    ]
    suffixes, pointers = sort_suffixes(data, depth)
    assert [prefixes[start] for start in suffixes] == sorted(prefixes)
    assert len(set(zip(prefixes, pointers))) == len(set(prefixes)) == len(set(pointers))


@runs(queries.substring_removals)
def test_removals_match_brute_force(result, data_dir):
    rows = read_table_rows(data_dir, "documents")
    expected = []
    for row, (kept_bytes, spans) in zip(
        rows,
        brute_force.remove_duplicate_substrings([row["text"] for row in rows], 200),
    ):
        n_bytes = len((row["text"] or "").encode())
        expected.append(
            (
                row["doc_id"],
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("length, max_part_pieces", [(1, 4_096), (12, 4_096), (25, 2)])
def test_dense_repeats_match_brute_force_including_split_partitions(
    spark, length, max_part_pieces
):
    rng = random.Random(length)
    phrases = ["a", "b", "é", "\0", "abba abba", "shared phrase here"]
    rows = [
        (doc_id, "".join(rng.choices(phrases, k=rng.randrange(40))))
        for doc_id in range(60)
    ]
    result = remove_repeated_substrings(
        documents(spark, rows), length, max_part_pieces
    ).collect()
    assert_matches_brute_force(result, rows, length)


def test_handles_edge_case_rows_and_exact_boundaries(spark, no_broadcasts):
    long_text = random_text(1, 90_000)
    passage = random_text(2, 100)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, "<" + long_text[262_000:262_400] + ">"),
        (4, "(" + passage[:199] + ")" + passage[300:500] + "é"),
        (4, "[" + passage[:199] + "]" + passage[300:500] + "è"),
        (5, passage[100:250]),
        (6, passage[250:400]),
        *[(7, random_text(3, 50))] * 2,
        (8, "z" * 200),
        (9, "y" * 201),
        (10, "periodic " * 2_000),
    ]
    result = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert_matches_brute_force(result, rows, 200)
    assert conflicting_columns_preserved(result)
    assert {row.kept_text for row in result if row.doc_id == 4} == {
        f"({passage[:199]})",
        f"[{passage[:199]}]",
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()
