"""End-to-end tests for the corpus pipeline, and edge-case tests for each stage."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelwords.sources.tables import table_path
from tests.helpers import write_table
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
)

ITEM = random_text(1, 30)
FOOTER = random_text(2, 12)
CLEAN_ROWS = [
    (
        doc_id,
        f"{random_text(doc_id, 60)}\n{random_text(-doc_id, 9)}",
        "en",
        "hot" if doc_id % 3 else "small",
    )
    for doc_id in range(10, 40)
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory, medium_dir):
    dirty_rows = [
        (1, "1234 5678", "en", "hot"),
        (2, None, None, None),
        (3, "Ελληνικά χωρίς ετικέτα", None, "hot"),
        (4, f"{random_text(4, 40)}\n{FOOTER}", "en", "hot"),
        (5, f"{random_text(5, 40)}\n{FOOTER}", "en", None),
        (50, CLEAN_ROWS[0][1].upper().replace("\n", " "), "en", "small"),
        (51, f"{random_text(51, 40)} {ITEM} {random_text(52, 40)}", "en", "hot"),
        CLEAN_ROWS[1],
    ]
    path = tmp_path_factory.mktemp("corpus")
    for name, rows in (
        ("documents", CLEAN_ROWS + dirty_rows),
        ("benchmark", [(1, ITEM)]),
    ):
        write_table(path, name, pq.read_table(table_path(medium_dir, name))[:0], rows)
    return str(path)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, folder):
    sequence = corpus_pipeline.run(spark, folder).collect()
    first_epoch_docs = sorted(
        (row.doc_id, row.text) for row in sequence if row.epoch == 0
    )
    assert first_epoch_docs == [
        (4, f"{random_text(4, 40)}\n{FOOTER}"),
        (5, random_text(5, 40)),
        *(row[:2] for row in CLEAN_ROWS),
    ]
    assert sorted(row.position for row in sequence) == list(range(len(sequence)))
    assert all(row.n_chars == len(row.text) for row in sequence)


def test_line_deduplication_removes_short_footer(spark, folder):
    docs = documents(
        spark, [(1, "one\nRead more.\ntwo"), (2, "three\nRead more.\nfour")]
    )
    deduplicated = corpus_pipeline.delete_repeated_lines(spark, docs, folder).collect()
    assert sorted(row[:2] for row in deduplicated) == [
        (1, "one\nRead more.\ntwo"),
        (2, "three\nfour"),
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES)
def test_stage_preserves_columns_and_handles_edge_cases_and_empty_input(
    spark, folder, name, stage
):
    rows = [
        *[CLEAN_ROWS[0]] * 2,
        (None, random_text(3, 50_000), "en"),
        (1, None),
        (2, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = stage(spark, docs, folder)
    assert result.dtypes[: len(docs.columns)] == docs.dtypes
    assert (
        name == corpus_pipeline.PIPELINE_STAGES[-1][0] or result.columns == docs.columns
    )
    output_rows = result.collect()
    assert {row[:2] for row in output_rows} >= {
        row[:2] for row in rows[:3]
    } and conflicting_columns_preserved(output_rows)
    assert stage(spark, docs.limit(0), folder).isEmpty()
