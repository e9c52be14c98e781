"""Test that pages are parsed in bounded slices regardless of batch size. All test pages are synthetic."""

import pyarrow as pa
from pyspark.sql import functions as F

from reelwords.functions.markup import page_text
from reelwords.operators import pages
from tests.helpers import assert_same_rows, table


def test_text_is_yielded_in_bounded_slices(monkeypatch):
    monkeypatch.setattr(pages, "_SLICE_CHARS", 100)
    batch = pa.array([f"<p>{number:047d}" for number in range(9)] + [None])
    slices = list(pages._parse_in_slices(iter([batch]), page_text, pa.string()))
    assert [len(texts) for texts in slices] == [2] * 5
    assert pa.concat_arrays(slices).to_pylist() == [
        f"{number:047d}" for number in range(9)
    ] + [""]


def test_paragraphs_are_yielded_incrementally_within_batch(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda return_type: lambda func: func)
    batch = pa.array(["<p>" + "word " * 2_000] * 300)
    slice_sizes = [
        len(parsed_slice) for parsed_slice in pages.paragraphs_of(iter([batch]))
    ]
    assert sum(slice_sizes) == 300 and max(slice_sizes) < 30


def test_paragraphs_keep_page_id_across_slices(spark):
    # Pad with HTML comments to force a slice boundary after every second page.
    padding = f"<!--{'x' * (pages._SLICE_CHARS // 2)}-->"
    rows = [
        (page_id, "u", f"<p>{page_id}{padding}<p>end" if page_id % 4 else None)
        for page_id in range(24)
    ]
    paragraphs_df = pages.explode_html_paragraphs(table(spark, "pages", rows)).select(
        "page_id", "para_idx", "text"
    )
    assert_same_rows(
        paragraphs_df,
        [
            (n, *paragraph)
            for n in range(24)
            if n % 4
            for paragraph in enumerate([str(n), "end"])
        ],
    )
