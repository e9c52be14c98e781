"""Tests for license template retrieval with MinHash LSH and verification by containment."""

import pytest

from reelwords.llm import queries
from reelwords.llm.license_templates import LicenseTemplate, get_standard_templates
from reelwords.llm.licenses import ScanConfig, scan_licenses
from tests.helpers import assert_same_rows, get_query_plan, collect_rows, runs
from tests.llm.brute_force import tokenize_casefolded
from tests.llm.corpora import (
    documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)


@pytest.mark.parametrize("n_shingles, window", [(1, 5), (8, 26), (100, 190)])
def test_band_count_meets_min_recall_at_worst_case_similarity(n_shingles, window):
    config = ScanConfig()
    jaccard = 0.8 * n_shingles / (window + 0.2 * n_shingles)
    n_bands = config.bands_for(n_shingles, window)
    assert (
        (1 - jaccard**2) ** n_bands
        <= 1 - config.min_recall
        < (1 - jaccard**2) ** (n_bands - 1)
    )


def test_each_standard_template_matches_only_itself(spark):
    templates = get_standard_templates()
    rows = [
        (key, f"{random_text(key, key % 70)}\n{text}\n{random_text(-key, 9)}")
        for key, (_, text) in enumerate(templates)
    ]
    findings_df = scan_licenses(documents(spark, rows))
    expected = [
        (key, name, 1.0, key % 70, len(tokenize_casefolded(text)))
        for key, (name, text) in enumerate(templates)
    ]
    assert_same_rows(findings_df, expected)
    assert "Exchange" not in get_query_plan(findings_df)


def test_filters_matches_by_exact_containment(spark):
    words = random_text(1, 54).split()
    edit_positions = [{9}, {9, 30}, {9, 20, 30}]
    edited_texts = [
        " ".join("x" if pos in positions else word for pos, word in enumerate(words))
        for positions in edit_positions
    ]
    rows = [
        (100 * i + offset, f"{random_text(2, offset)} {edited_texts[i]}")
        for i in range(3)
        for offset in range(70)
    ]
    findings_df = scan_licenses(
        documents(spark, rows), [LicenseTemplate("own", " ".join(words))]
    ).select("doc_id", "containment")
    assert_same_rows(
        findings_df,
        [
            (100 * i + offset, containment)
            for i, containment in enumerate([0.9, 0.8])
            for offset in range(70)
        ],
    )


@runs(queries.license_findings, "medium_dir")
def test_exact_findings_match_substring_search(result, medium_dir):
    notices = [
        (name, f" {' '.join(tokenize_casefolded(text))} ")
        for name, text in get_standard_templates()
    ]
    texts = {
        row["doc_id"]: f" {' '.join(tokenize_casefolded(row['text']))} "
        for row in read_table_rows(medium_dir, "documents")
    }
    expected = {
        (doc_id, name)
        for doc_id, text in texts.items()
        for name, notice in notices
        if notice in text
    }
    assert len(expected) > 10
    assert_same_rows(
        [finding[:2] for finding in collect_rows(result) if finding[2] == 1], expected
    )


def test_edge_case_rows(spark):
    two_notices = (
        "ALL RIGHTS\nRESERVED!! Released under the MIT license. All rights reserved"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "all rights"),
        *[(4, two_notices)] * 2,
        (None, random_text(1, 80_000) + " all rights reserved"),
    ]
    findings_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows))
    ).select("doc_id", "license", "start_word")
    reserved = "All-Rights-Reserved"
    assert_same_rows(
        findings_df, [*[(4, reserved, 0), (4, "MIT", 3)] * 2, (None, reserved, 80_000)]
    )
    assert scan_licenses(
        documents(spark, rows),
        [LicenseTemplate("none", None), LicenseTemplate("blank", "...")],
    ).isEmpty()
    assert scan_licenses(documents(spark, [])).isEmpty()
