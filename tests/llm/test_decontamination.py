"""Tests for windowed SimHash, the Hamming index and benchmark contamination detection."""

import numpy as np
import pytest

from reelwords.llm import queries
from reelwords.llm.arrays import unpack_bits, ngram_hashes, pack_bits
from reelwords.llm.decontamination import (
    HammingIndex,
    MatchConfig,
    drop_contaminated,
    find_benchmark_leaks,
    weighted_similarity,
    window_fingerprints,
)
from reelwords.llm.words import TokenizedTexts
from reelwords.sources.tables import create_local_dataframe
from tests.helpers import assert_same_rows, collect_rows, runs
from tests.llm.brute_force import tokenize_casefolded
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)


def benchmark(spark, rows):
    return create_local_dataframe(spark, rows, "item_id bigint, text string")


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed_hashes = rng.integers(0, 2**64, 300, np.uint64)
    query_hashes = indexed_hashes ^ pack_bits(
        rng.random((300, 64)) < np.linspace(0, 0.25, 300)[:, None]
    )
    matches = {
        pair
        for batch in HammingIndex(indexed_hashes, radius).search(query_hashes)
        for pair in zip(*batch)
    }
    assert matches == set(
        zip(
            *np.nonzero(
                np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius
            )
        )
    )


@pytest.mark.parametrize("size", [11, 255, 701])
def test_prefix_sum_fingerprints_match_per_window_simhash(size):
    words = TokenizedTexts([random_text(1, 67_000) + " again" * 900])
    features = ngram_hashes(words.hashes(), 2)
    starts = np.array([0, 7, 65_530, 65_536, 67_100])
    expected = [
        pack_bits(unpack_bits(features[start : start + size]).sum(axis=0) > size / 2)[0]
        for start in starts
    ]
    assert window_fingerprints(words, {size: starts})[size].tolist() == expected


def test_similarity_is_weighted_fraction_of_words_in_shared_shingles():
    assert weighted_similarity("abcd", [1, 1, 0.5], "abxd") == (1 + 1) / (
        1 + 1 + 0.75 + 0.5
    )


def test_shared_instructions_are_not_flagged_as_leaks(spark):
    items = [
        (key, f"{random_text(0, 60)} {random_text(key, 6)}") for key in range(1, 30)
    ]
    docs_df = documents(
        spark, [items[0], (99, f"{random_text(0, 60)} {random_text(99, 6)}")]
    )
    assert_same_rows(
        find_benchmark_leaks(docs_df, benchmark(spark, items)),
        [(1, 1, True, 1.0, 0, 66)],
    )


def test_flags_distinctive_lines_but_not_short_or_common_lines(spark):
    common = random_text(0, 12)
    question = random_text(1, 8)
    short = random_text(2, 7)
    items = [
        (1, f"{common}\n{question}\n{short}"),
        *((key, f"{common}\n{random_text(key, 9)}") for key in (3, 4)),
    ]
    docs_df = documents(
        spark,
        [
            (key, f"before {line} after")
            for key, line in enumerate([common, question, short])
        ],
    )
    assert_same_rows(
        find_benchmark_leaks(docs_df, benchmark(spark, items)),
        [(1, 1, False, 1.0, 1, 8)],
    )


def test_detects_exact_matches_at_any_length_and_offset(spark):
    items = [(length, random_text(length, length)) for length in [*range(5, 70), 400]]
    rows = [
        (100 * key + offset, f"{random_text(-1, offset)} {text}")
        for key, text in items
        for offset in range(9)
    ]
    leaks_df = find_benchmark_leaks(
        documents(spark, rows), benchmark(spark, items), MatchConfig(block_chars=8_000)
    )
    assert_same_rows(
        leaks_df,
        [
            (100 * key + offset, key, True, 1.0, offset, key)
            for key, _ in items
            for offset in range(9)
        ],
    )


def test_items_shorter_than_shingle_require_full_match(spark):
    items = [(length, random_text(length, length)) for length in range(1, 5)]
    contaminated_rows = [
        (10 * key + offset, f"{random_text(9, offset)} {text.upper()}!")
        for key, text in items
        for offset in range(3)
    ]
    words = items[-1][1].split()
    non_matches = [
        words[:3],
        words[3:],
        words[::-1],
        [*words[:2], "x", *words[2:]],
        [f"{items[0][1]}s"],
    ]
    clean_rows = [
        (100 + key, " ".join(tokens)) for key, tokens in enumerate(non_matches)
    ]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    benchmark_df = benchmark(spark, [*items, (5, "?!")])
    expected = [
        (10 * key + offset, key, True, 1.0, offset, key)
        for key, _ in items
        for offset in range(3)
    ]
    assert_same_rows(find_benchmark_leaks(docs_df, benchmark_df), expected)
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df).select("doc_id", "text"), clean_rows
    )


def test_short_cjk_question_is_reported_for_each_matching_item(spark):
    # Synthetic question with only a few clauses and no spaces.
    question = "小明有五个苹果，送给朋友两个，还剩下几个？"
    docs_df = documents(spark, [(1, f"题目：{question}三个。")])
    benchmark_df = benchmark(spark, [(1, question), (2, question)])
    assert_same_rows(
        find_benchmark_leaks(docs_df, benchmark_df),
        [(1, key, True, 1.0, 1, 3) for key in (1, 2)],
    )


def test_detects_near_duplicates_but_not_partial_overlaps(spark):
    words = random_text(1, 80).split()
    edits = [(["x"], 1), (["x"], 0), ([], 1)]
    edited = [
        words[:pos] + inserted + words[pos + n_deleted :]
        for pos in range(80)
        for inserted, n_deleted in edits
    ]
    overlapping = [
        words[:45],
        words[::-1],
        ["x" if pos % 4 == 0 else word for pos, word in enumerate(words)],
    ]
    rows = [
        (key, f"{random_text(2, 30)} {' '.join(tokens)} {random_text(3, 50)}")
        for key, tokens in enumerate(edited + overlapping)
    ]
    leaks = collect_rows(
        find_benchmark_leaks(
            documents(spark, rows), benchmark(spark, [(1, " ".join(words))])
        )
    )
    assert sorted(leak[0] for leak in leaks) == list(range(len(edited)))


@runs(queries.benchmark_leaks, "medium_dir")
def test_exact_leaks_match_substring_search(result, medium_dir):
    docs, items = (
        {
            row[id_column]: f" {' '.join(tokenize_casefolded(row['text']))} "
            for row in read_table_rows(medium_dir, name)
        }
        for name, id_column in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs.items()
        for item_id, item in items.items()
        if item in text
    ]
    assert len(expected) > 10
    assert_same_rows(
        [leak[:2] for leak in collect_rows(result) if leak[2:4] == (True, 1)], expected
    )
    assert min(result["similarity"].to_pylist()) >= 0.8


def test_edge_case_rows(spark):
    item = "Die Straße ist lang, sagte sie gestern."
    benchmark_df = benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (None, random_text(1, 20)),
            (2, None),
            (3, ""),
            (4, "too short"),
        ],
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "too long"),
        (4, "shares only its id"),
        (None, "clean"),
    ]
    contaminated_rows = [
        *[(4, item.upper().replace(" ", "!\n"))] * 2,
        (None, f"{random_text(2, 80_000)} {random_text(1, 20)}"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*clean_rows, *contaminated_rows, (3, "too short")])
    )
    expected = [
        *[(4, 1, True, 1.0, 0, 7)] * 2,
        (None, None, True, 1.0, 80_000, 20),
        (3, 4, True, 1.0, 0, 2),
    ]
    assert_same_rows(find_benchmark_leaks(docs_df, benchmark_df), expected)
    decontaminated_rows = drop_contaminated(docs_df, benchmark_df).collect()
    assert_same_rows([row[:2] for row in decontaminated_rows], clean_rows)
    assert conflicting_columns_preserved(decontaminated_rows)


def test_empty_tables_have_no_leaks(spark):
    rows = [(1, random_text(1, 20))]
    assert find_benchmark_leaks(documents(spark, []), benchmark(spark, rows)).isEmpty()
    assert find_benchmark_leaks(documents(spark, rows), benchmark(spark, [])).isEmpty()
