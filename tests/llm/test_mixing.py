"""Tests for Pfair scheduling and training data mixing."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import length

from reelwords.llm import pfair, queries
from reelwords.llm.mixing import mix_sources
from reelwords.llm.pfair import PfairSchedule, to_integer_shares
from tests.helpers import assert_same_rows, runs, settings
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)


def max_weight_deviation(sources_by_slot, weights):
    slot_counts, max_lag = Counter(), 0
    for n_slots, source in enumerate(sources_by_slot, 1):
        slot_counts[source] += 1
        max_lag = max(
            max_lag,
            *(
                abs(slot_counts[name] - weight * n_slots)
                for name, weight in weights.items()
            ),
        )
    return max_lag


@given(st.lists(st.integers(1, 40), min_size=1, max_size=7))
def test_lag_stays_below_one_block_throughout_period(shares):
    assignments = [entry[:2] for entry in PfairSchedule(shares).turns(0, sum(shares))]
    assert [slot for slot, _ in assignments] == list(range(sum(shares)))
    weights = {
        source: Fraction(share, sum(shares)) for source, share in enumerate(shares)
    }
    assert max_weight_deviation([source for _, source in assignments], weights) < 1


@given(st.lists(st.integers(1, 200), min_size=1, max_size=9), st.integers(0, 3_000))
def test_schedule_resumes_exactly_from_any_slot(shares, start):
    schedule = PfairSchedule(shares)
    assert (
        list(schedule.turns(start, start + 50))
        == list(schedule.turns(0, start + 50))[start:]
    )


def test_distributed_schedule_matches_sequential_schedule(spark):
    schedule = PfairSchedule(
        to_integer_shares([size**0.7 for size in (900, 70, 33, 5, 1)])
    )
    assert_same_rows(
        schedule.timetable(spark, 5_000, stretch_slots=300),
        list(schedule.turns(0, 5_000)),
    )


def test_irrational_weights_do_not_drift_after_trillion_slots():
    weights = [2**0.5, 3**0.5, 0.00037]
    for slot, source, block, _, _ in PfairSchedule(to_integer_shares(weights)).turns(
        10**12, 10**12 + 20_000
    ):
        share = Fraction(weights[source]) / sum(map(Fraction, weights))
        assert abs(block + 1 - share * (slot + 1)) < 1.001


def test_sequence_is_unchanged_when_schedule_exceeds_broadcast_limit(
    spark, monkeypatch
):
    docs_df = documents(
        spark,
        [(key, "", "en", "hot" if key % 3 else f"s{key % 7}") for key in range(500)],
    )
    broadcast_rows = mix_sources(docs_df).collect()
    monkeypatch.setattr(pfair, "MAX_BROADCAST_SLOTS", 0)
    assert_same_rows(mix_sources(docs_df).collect(), broadcast_rows)


def test_preserves_values_of_rows_with_duplicate_ids(spark):
    rows = [
        (1, None, "x", "a"),
        (1, "x", None, "a"),
        (1, "null", "x", "a"),
        *[(1, "x", "x", "a")] * 2,
    ]
    assert_same_rows(
        [
            row[:4]
            for row in mix_sources(documents(spark, rows), block_size=1).collect()
        ],
        rows,
    )


def test_integer_shares_preserve_simple_ratios_and_are_never_zero():
    assert to_integer_shares([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert to_integer_shares([7, 7, 7]) == [1, 1, 1]
    large, small = to_integer_shares([1, 1e-9])
    assert large / small == pytest.approx(1e9)
    assert min(to_integer_shares([1, 1e-30])) == 1


def test_schedule_matches_hand_computed_example(spark):
    docs_df = documents(
        spark, [(key, "", "en", source) for key, source in enumerate("aaaaaabbcz")]
    )
    mixed_df = mix_sources(
        docs_df, {"a": 0.5, "b": 0.3, "c": 0.2, "absent": 1}, block_size=1, n_slots=10
    )
    rows = sorted(
        mixed_df.select("slot", "source", "release", "deadline", "epoch").collect()
    )
    assert [tuple(row[1:]) for row in rows] == [
        ("a", 0, 2, 0),
        ("b", 0, 4, 0),
        ("a", 2, 4, 0),
        ("c", 0, 5, 0),
        ("a", 4, 6, 0),
        ("b", 3, 7, 0),
        ("a", 6, 8, 0),
        ("b", 6, 10, 1),
        ("a", 8, 10, 0),
        ("c", 5, 10, 1),
    ]


@runs(queries.source_mixture)
def test_mixture_includes_all_documents_and_matches_target_weights(result, data_dir):
    rows = result.sort_by("position").to_pylist()
    assert [row["position"] for row in rows] == list(range(len(rows)))
    first_epoch_ids = sorted(row["doc_id"] for row in rows if row["epoch"] == 0)
    assert first_epoch_ids == sorted(
        row["doc_id"] for row in read_table_rows(data_dir, "documents")
    )
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    sizes = Counter(row["source"] for row in read_table_rows(data_dir, "documents"))
    target_weights = {
        name: size**0.7 / sum(other**0.7 for other in sizes.values())
        for name, size in sizes.items()
    }
    assert {row["source"]: row["weight"] for row in rows} == pytest.approx(
        target_weights
    )
    assert (
        max_weight_deviation([row["source"] for row in rows[::8]], target_weights) < 1
    )


def test_character_blocks_are_fully_packed_and_preserve_all_text(spark):
    rows = [
        (
            key,
            random_text(key, 1 + 7 * (key % 9)),
            "en",
            "long" if key % 9 > 5 else "short",
        )
        for key in range(40)
    ]
    mixed_df = mix_sources(
        documents(spark, rows),
        {"long": 1, "short": 2},
        block_size=100,
        length=length("text"),
    )
    pieces = sorted(mixed_df.collect(), key=lambda row: row.position)
    position = 0
    reassembled = {}
    for piece in pieces:
        assert (
            piece.position == position
            and (position + piece.piece_length - 1) // 100 == piece.slot
        )
        position += piece.piece_length
        if piece.epoch == 0:
            reassembled[piece.doc_id] = (
                reassembled.get(piece.doc_id, "")
                + piece.text[piece.piece_start :][: piece.piece_length]
            )
    assert reassembled == {key: text for key, text, *_ in rows} and position % 100 == 0
    sources_by_slot = {piece.slot: piece.source for piece in pieces}
    assert (
        max_weight_deviation(
            sources_by_slot.values(), {"long": Fraction(1, 3), "short": Fraction(2, 3)}
        )
        < 1
    )


def test_sequence_is_independent_of_partitioning(spark):
    docs_df = documents(
        spark,
        [(key, "", "en", "hot" if key % 3 else f"s{key % 4}") for key in range(600)],
    )
    expected = mix_sources(docs_df).collect()
    with settings(spark, {"spark.sql.shuffle.partitions": "17"}):
        assert_same_rows(mix_sources(docs_df.repartition(5)).collect(), expected)


def test_assigns_positions_to_all_edge_case_rows(spark):
    rows = [
        *[(1, "twice", "en", "a")] * 2,
        (None, None, None, "a"),
        (2, ""),
        (3, random_text(1, 50_000)),
        (None, "x"),
    ]
    mixed_rows = mix_sources(
        with_conflicting_columns(documents(spark, rows)), block_size=1
    ).collect()
    assert_same_rows([row[:2] for row in mixed_rows], [row[:2] for row in rows])
    assert [row.source for row in sorted(mixed_rows, key=lambda row: row.position)] == [
        "a",
        None,
    ] * 3
    assert conflicting_columns_preserved(mixed_rows)
    assert mix_sources(documents(spark, [])).isEmpty()
