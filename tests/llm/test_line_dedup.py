"""Tests for line deduplication using a suffix array over line IDs and its LCP intervals."""

import os
import random

from hypothesis import given
from hypothesis import strategies as st

from reelwords.llm import queries
from reelwords.llm.line_dedup import remove_repeated_lines
from reelwords.llm.suffix_array import (
    longest_previous_factors,
    find_earlier_matches,
    rank_suffixes,
)
from reelwords.sources.folders import ScratchSpace
from reelwords.sources.tables import create_local_dataframe
from tests.helpers import assert_same_rows, collect_rows, runs
from tests.llm import brute_force
from tests.llm.corpora import (
    column_by_doc_id,
    documents,
    conflicting_columns_preserved,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

_RNG = random.Random(5)
SEQUENCES = [
    "".join(_RNG.choices(["a", "b", "c", "abcab"], k=_RNG.randint(1, 7)))
    for _ in range(50)
]
SEQUENCES += ["a" * 13] * 2


def create_symbols_df(spark):
    sorted_symbols = sorted("".join(SEQUENCES))
    rows = [
        (key, 0, pos, sorted_symbols.index(seq[pos]))
        for key, seq in enumerate(SEQUENCES)
        for pos in range(len(seq))
    ]
    return create_local_dataframe(
        spark, rows, "id bigint, variant bigint, pos int, symbol bigint"
    )


def test_prefix_doubling_ranks_match_sorted_suffixes(spark):
    suffixes = {
        (key, pos): seq[pos:]
        for key, seq in enumerate(SEQUENCES)
        for pos in range(len(seq))
    }
    sorted_suffixes = sorted(suffixes.values())
    with ScratchSpace() as scratch:
        ranked_df = rank_suffixes(
            create_symbols_df(spark), stripe_ranks=50, scratch=scratch
        ).select("id", "pos", "rank")
        assert_same_rows(
            ranked_df,
            [
                (*location, sorted_suffixes.index(suffix))
                for location, suffix in suffixes.items()
            ],
        )


@given(st.text("ab", min_size=1, max_size=40))
def test_longest_previous_factors_match_brute_force(text):
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    lcp = [
        0,
        *(
            len(os.path.commonprefix([text[a:], text[b:]]))
            for a, b in zip(suffix_array, suffix_array[1:])
        ),
    ]
    [expected] = brute_force.longest_previous_match_lengths([text])
    assert longest_previous_factors(suffix_array, lcp) == [
        expected[start] for start in suffix_array
    ]


def test_match_lengths_are_exact_across_suffix_array_blocks(spark, no_broadcasts):
    match_lengths = [[0] * len(seq) for seq in SEQUENCES]
    with ScratchSpace() as scratch:
        for key, _, pos, length in collect_rows(
            find_earlier_matches(create_symbols_df(spark), scratch, max_block=9)
        ):
            match_lengths[key][pos] = max(match_lengths[key][pos], length)
    assert match_lengths == list(brute_force.longest_previous_match_lengths(SEQUENCES))


@runs(queries.deduplicated_lines)
def test_deduplicated_texts_match_brute_force(result, data_dir):
    rows = sorted(read_table_rows(data_dir, "documents"), key=lambda row: row["doc_id"])
    expected = brute_force.remove_duplicate_lines([row["text"] for row in rows])
    assert column_by_doc_id(result, "text") == {
        row["doc_id"]: text for row, text in zip(rows, expected)
    }
    assert sum(result["n_removed_lines"].to_pylist()) > 100


def test_edge_case_rows_and_short_lines(spark):
    line = random_text(1, 10)
    other_line = random_text(2, 10)
    long_text = "\n".join(random_text(seed, 8) for seed in range(10, 5_000))
    rows = [
        *[(1, f"}}\n{line}\n\nend")] * 2,
        (2, f"start\n{line}\n\nend\n}}"),
        (3, f"}}\n{line}\n\nend"),
        (4, None),
        (5, ""),
        (6, f"{other_line}\n{other_line}\n{other_line}"),
        (7, f"{long_text}\n{line}"),
        (None, f"{other_line}\nno id"),
    ]
    result = remove_repeated_lines(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = [
        *[(*rows[0], [], 0)] * 2,
        (2, "start\n}", [(1, 3)], 3),
        (3, "", [(0, 4)], 4),
        (4, None, [], 0),
        (5, "", [], 0),
        (6, other_line, [(1, 2)], 2),
        (7, long_text, [(4_990, 1)], 1),
        (None, "no id", [(0, 1)], 1),
    ]
    assert_same_rows(
        [
            (row.doc_id, row.text, row.removed_runs, row.n_removed_lines)
            for row in result
        ],
        expected,
    )
    assert conflicting_columns_preserved(result)


def test_removes_short_duplicates_unless_blank_or_punctuation(spark):
    cases = [
        ("one\nRead more.\ntwo\n\n_ }\nthree\n7\nfour\n完",) * 2,
        ("five\nRead more.\nsix\nRead more.\nseven", "five\nsix\nseven"),
        ("eight\n完\nnine\n7", "eight\nnine"),
        ("ten\n\n_ }\neleven",) * 2,
        ("Hi", "Hi"),
        ("Hi", ""),
    ]
    texts, expected = zip(*cases)
    result_df = remove_repeated_lines(documents(spark, list(enumerate(texts)))).select(
        "doc_id", "text"
    )
    assert_same_rows(result_df, list(enumerate(expected)))


def test_keeps_duplicates_shorter_than_min_lines(spark):
    docs_df = documents(spark, [(1, "a\nb\nc"), (2, "b\nx\na\nb")])
    result_df = remove_repeated_lines(docs_df, min_lines=2, min_chars=0).select(
        "doc_id", "text"
    )
    assert_same_rows(result_df, [(1, "a\nb\nc"), (2, "b\nx")])
