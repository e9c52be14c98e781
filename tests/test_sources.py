"""Tests for readers, writers and filesystem utilities. The malformed lines in this file are synthetic."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from reelwords.sources import folders
from reelwords.sources.datasets import load_dataset, save_dataset, save_text
from reelwords.sources.delimited import (
    MalformedLineError,
    read_movies,
    read_ratings,
    read_users,
)
from reelwords.sources.html_files import read_html_pages, write_html_pages
from reelwords.sources.keyed_table import KeyedTable
from reelwords.sources.numbered_lines import read_numbered_lines
from reelwords.sources.tables import create_local_dataframe
from reelwords.sources.word_rows import read_word_rows
from tests.helpers import (
    assert_same_rows,
    read_json_lines,
    parse_utc_timestamp,
    collect_rows,
    count_scanned_rows,
    settings,
    table,
)


def write_text_file(directory, text, encoding="utf-8"):
    path = directory / "input.dat"
    path.write_bytes(text.encode(encoding))
    return str(path)


def test_every_line_is_parsed_or_quarantined(spark, tmp_path):
    path = write_text_file(
        tmp_path, "1::2::+4::60\r\n\n1::2::4.5::60\n007::2::9::soon\n1::2::3\n"
    )
    valid_df = read_ratings(spark, path, quarantine=str(tmp_path / "bad"))
    assert_same_rows(
        valid_df,
        [(1, 2, 4, parse_utc_timestamp("1970-01-01 00:01:00")), (7, 2, 9, None)],
    )
    quarantined_df = load_dataset(spark, str(tmp_path / "bad"))
    assert_same_rows(
        quarantined_df.select("file_name", "line", "reason"),
        [
            ("ratings", "", "field_count"),
            ("ratings", "1::2::4.5::60", "not_integer"),
            ("ratings", "1::2::3", "field_count"),
        ],
    )
    assert quarantined_df.first().path.endswith("/input.dat")


@pytest.mark.parametrize("read", [read_ratings, read_movies, read_users])
def test_strict_mode_raises_on_malformed_line(spark, tmp_path, read):
    with pytest.raises(MalformedLineError, match="field_count.*input.dat.*broken"):
        read(
            spark,
            write_text_file(tmp_path, "broken\n"),
            quarantine=str(tmp_path / "bad"),
            strict=True,
        )


def test_read_without_quarantine_accepts_only_valid_files(spark, tmp_path):
    assert_same_rows(
        read_users(spark, write_text_file(tmp_path, "1::::25::4::007\n")),
        [(1, "", 25, 4, "007")],
    )
    with pytest.raises(MalformedLineError, match="not_integer"):
        read_users(spark, write_text_file(tmp_path, "1::F::::4::007\n"))


def test_read_movies_supports_latin1_encoding(spark, tmp_path):
    path = write_text_file(tmp_path, "1::Café (1999)::Drama||War\n", "latin-1")
    assert_same_rows(
        read_movies(spark, path, encoding="ISO-8859-1"),
        [(1, "Café (1999)", ["Drama", "War"])],
    )


def test_word_rows_drop_only_trailing_empty_fields(spark, tmp_path):
    df = read_word_rows(
        spark, write_text_file(tmp_path, "a||b||\n|a; \n||\n\n"), separator="|"
    )
    assert_same_rows(df, [(["a", "", "b"],), (["", "a; "],), ([],), ([],)])


@pytest.mark.parametrize("save", [save_dataset, save_text])
def test_save_round_trips_losslessly_and_never_overwrites(spark, tmp_path, save):
    rows = [(2**63 - 1, ["a\n", "", '"\\\U0001f331'], 1 / 3), (None, [], None)]
    df = create_local_dataframe(
        spark, rows, "id bigint, words array<string>, ratio double"
    )
    path = str(tmp_path / "a b")
    saved_df = save(df, path)
    with pytest.raises(FileExistsError):
        save(df.limit(0), path)
    assert sorted(collect_rows(saved_df), key=str) == rows


def test_save_text_writes_one_json_line_per_row(spark, tmp_path):
    save_text(
        create_local_dataframe(spark, [("a\nb", None)], "text string, ratio double"),
        str(tmp_path / "out"),
    )
    assert list(map(json.loads, read_json_lines(tmp_path))) == [
        {"text": "a\nb", "ratio": None}
    ]


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(Exception, match="on purpose"):
        save_dataset(
            spark.range(1).selectExpr("string(raise_error('on purpose')) AS x"),
            str(tmp_path / "out"),
        )
    assert folders.entries(spark, str(tmp_path)) == []


def test_html_files_round_trip_byte_for_byte(spark, tmp_path):
    pages = [
        (-1, "u", "\ufeff<p>a\r\nb\r\U0001f331\n\n"),
        (2, "u", " "),
        (3, "u", " "),
        (4, "u", ""),
        (5, "u", None),
    ]
    output_dir = tmp_path / "pages é"
    write_html_pages(table(spark, "pages", pages), str(output_dir))
    assert sorted(file.name for file in output_dir.iterdir()) == [
        "-1.html",
        "2.html",
        "3.html",
    ]
    loaded_rows = collect_rows(read_html_pages(spark, str(output_dir)))
    assert {page_id: html for page_id, _, html in loaded_rows} == {
        page_id: html for page_id, _, html in pages[:3]
    }
    assert all(url.endswith(f"/{page_id}.html") for page_id, url, _ in loaded_rows)


def test_write_html_pages_rejects_object_store_path(spark):
    with pytest.raises(ValueError, match="s3a"):
        write_html_pages(
            table(spark, "pages", [(1, "u", "x")]), "s3a://made-up-bucket/pages"
        )


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    lines = [
        "" if line_number % 7 == 0 else f"line {line_number}"
        for line_number in range(1, 901)
    ]
    for file_name, file_lines in (("b.dat", lines[500:]), ("a.dat", lines[:500])):
        (tmp_path / file_name).write_text("\n".join(file_lines) + "\n")
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "1000"}
    ), folders.ScratchSpace() as scratch:
        assert_same_rows(
            read_numbered_lines(spark, str(tmp_path), scratch), enumerate(lines, 1)
        )


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (
        folders.make_scratch_folder(spark, "x") for _ in range(2)
    )
    assert first_path != second_path
    assert Path(first_path.removeprefix("file:")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_materialized_table_is_deleted_on_context_exit(spark):
    with folders.materialized(spark.range(3)) as materialized_df:
        assert materialized_df.count() == 3
        files = materialized_df.inputFiles()
    assert files and not any(folders.exists(spark, file) for file in files)


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_stub = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(spark_stub)


def test_keyed_table_upserts_are_idempotent_across_compactions(spark, tmp_path):
    schema = "key int, rank bigint"
    keyed_table = KeyedTable(
        spark, str(tmp_path / "table"), schema, ["key"], found_by=["key"], merge_every=2
    )
    assert keyed_table.read().isEmpty()

    keyed_table.upsert(
        create_local_dataframe(spark, [(1, 10), (2, 20)], schema), "first"
    )
    keyed_table.upsert(
        create_local_dataframe(spark, [(2, 21), (3, 30)], schema), "second"
    )
    assert_same_rows(keyed_table.read(), [(1, 10), (2, 21), (3, 30)])

    (tmp_path / "table" / "_draft-of-a-killed-run").mkdir()
    for change_id in ("third", "third", "first", "fourth"):
        keyed_table.add(
            create_local_dataframe(spark, [(2, 100), (4, 100)], schema), change_id
        )
    assert sorted(path.name for path in tmp_path.glob("table/*.from*")) == [
        "000000002.from1",
        "000000004.from1",
    ]
    assert_same_rows(keyed_table.read(), [(1, 10), (2, 221), (3, 30), (4, 200)])
    assert_same_rows(
        keyed_table.read(
            matching=create_local_dataframe(spark, [(2,), (2,), (9,)], "key int")
        ),
        [(2, 221)],
    )
    assert_same_rows(keyed_table.read_change("second"), [(2, 21), (3, 30)])
    with pytest.raises(ValueError):
        keyed_table.upsert(keyed_table.read(), "../elsewhere")


def test_small_batch_avoids_full_table_scan_and_rewrite(spark, tmp_path):
    schema = "key bigint, total bigint"
    keyed_table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], found_by=["key"], merge_every=3
    )
    keyed_table.upsert(
        spark.range(600_000).selectExpr("id AS key", "1 AS total"), "history"
    )
    for batch_id in range(5):
        keyed_table.add(
            create_local_dataframe(spark, [(5, 10), (-1, 1)], schema),
            f"batch-{batch_id}",
        )
    assert spark.read.parquet(f"{tmp_path}/000000006.from4").count() == 2

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = keyed_table.read(
            matching=create_local_dataframe(spark, [(5,), (77,)], "key int")
        )
        assert count_scanned_rows(matched_df) < 60_000
    assert_same_rows(matched_df, [(5, 51), (77, 1)])
