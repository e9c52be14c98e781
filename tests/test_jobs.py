"""End-to-end tests for batch jobs: outputs, quarantined records, failure recovery and reruns."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from reelwords import cli
from reelwords.jobs import deliveries, ratings_report
from reelwords.jobs.rating_files import RatingFiles
from reelwords.operators.facts import build_rating_facts
from reelwords.operators.profiles import ENTRY_FIELDS, USER_COLUMNS, flatten_profiles
from reelwords.sources.datasets import load_dataset
from reelwords.sources.delimited import MalformedLineError
from tests.helpers import (
    assert_same_rows,
    parse_date,
    read_json_lines,
    get_modification_times,
    parse_utc_timestamp,
    make_rating_tables,
    table,
)


@pytest.fixture
def files(tmp_path):
    # Synthetic data with one deliberately malformed line per file.
    contents = {
        "ratings": "1::10::4::1\n1::20::5::2\n2::20::3::3\n2::99::3::4\nbroken\n",
        "movies": "10::Alpha::Fantasy\n20::Beta::Horror\nx::Gamma::War\n",
        "users": "1::F::25::12::1\n2::M::1::4::2\n3::M::::4::3\n",
    }
    for name, text in contents.items():
        (tmp_path / f"{name}.dat").write_text(text)
    return RatingFiles(*(str(tmp_path / f"{name}.dat") for name in contents))


def _create_failing_df(rows):
    """Return a DataFrame over `rows` whose tasks fail at execution time."""
    return rows.repartition(2).filter("boolean(raise_error('on purpose'))")


def _run_cli(command, *flags, **options):
    cli.main(
        [
            command,
            *flags,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_file_job_writes_output_and_quarantine_without_overwriting(
    spark, files, tmp_path
):
    paths = {
        "ratings": files.ratings,
        "movies": files.movies,
        "users": files.users,
        "output": tmp_path / "out",
    }
    with pytest.raises(MalformedLineError):
        _run_cli("top-movies", "--strict", **paths)
    _run_cli("top-movies", **paths, by="gender", k=1)
    with pytest.raises(FileExistsError):
        _run_cli("top-movies", **paths)

    top_movies_df = load_dataset(spark, f"{tmp_path}/out/top_movies")
    assert_same_rows(top_movies_df, [("F", [("Beta", 5.0)]), ("M", [("Beta", 3.0)])])
    assert_same_rows(
        load_dataset(spark, f"{tmp_path}/out/quarantine")
        .filter("attempt = 2")
        .select("file_name", "reason"),
        [
            ("ratings", "field_count"),
            ("movies", "not_integer"),
            ("users", "not_integer"),
        ],
    )


def test_validated_files_pass_strict_profile_preparation(spark, files, tmp_path):
    paths = {"ratings": files.ratings, "movies": files.movies, "users": files.users}
    with pytest.raises(MalformedLineError):
        _run_cli("validate", "--strict", **paths, output=tmp_path / "screened")
    assert_same_rows(
        load_dataset(spark, f"{tmp_path}/screened/report"),
        [
            ("ratings", 4, "2::99::3::4", "unknown_movie"),
            ("ratings", 5, "broken", "field_count"),
            ("movies", 3, "x::Gamma::War", "not_integer"),
            ("users", 3, "3::M::::4::3", "not_integer"),
        ],
    )
    accepted_paths = {name: tmp_path / "screened" / "accepted" / name for name in paths}
    assert_same_rows(
        spark.read.text(str(accepted_paths["movies"])),
        [("10::Alpha::Fantasy",), ("20::Beta::Horror",)],
    )
    _run_cli("prepare-profiles", "--strict", **accepted_paths, output=tmp_path / "out")
    profiles_df = load_dataset(spark, f"{tmp_path}/out/profiles")
    assert_same_rows(
        profiles_df.select("user_id", "part", "n_ratings"), [(1, 0, 2), (2, 0, 1)]
    )


def test_resumed_report_recomputes_only_incomplete_section(
    spark, files, tmp_path, monkeypatch
):
    output_dir = tmp_path / "report"
    with monkeypatch.context() as patch, pytest.raises(Exception, match="on purpose"):
        patch.setitem(ratings_report.REPORT_SECTIONS, "top", _create_failing_df)
        ratings_report.write_report(spark, files, str(output_dir))
    assert (output_dir / "views").exists() and not (output_dir / "top").exists()
    mtimes_before = get_modification_times(output_dir)

    with pytest.raises(ValueError, match="other movies"):
        ratings_report.write_report(
            spark, replace(files, movies=files.users), str(output_dir)
        )
    Path(files.ratings).write_text("")
    report_df = ratings_report.write_report(spark, files, str(output_dir))
    assert mtimes_before.items() < get_modification_times(output_dir).items()
    assert_same_rows(
        report_df,
        [
            ("profiles", None, None, 2.0),
            ("views", None, None, 2.0),
            ("top", 1, "Beta", 3.0),
            ("top", 25, "Alpha", 4.0),
            ("top", 25, "Beta", 5.0),
            ("correlation", 12, "Fantasy", 1.0),
        ],
    )


def test_upsert_keeps_latest_rating_across_failures_and_retries(spark, tmp_path):
    january = parse_utc_timestamp("2023-01-10 00:00:00")
    february = parse_utc_timestamp("2023-02-10 00:00:00")
    early = parse_date("2023-02-10")
    late = parse_date("2023-03-01")
    first_batch = [
        (1, 1, 3, february, early),
        (1, 2, 3, january, early),
        (1, 3, 3, None, early),
    ]
    second_batch = [
        (1, 1, 5, january, late),
        (1, 2, None, february, late),
        (1, 3, 1, january, late),
        (2, 1, 9, None, late),
    ]
    ratings_table = deliveries.get_latest_ratings_table(spark, str(tmp_path / "table"))
    deliveries.upsert_latest_ratings(
        ratings_table, table(spark, "ratings", first_batch), "first"
    )

    delivery_df = table(spark, "ratings", second_batch * 2)
    with pytest.raises(Exception, match="on purpose"):
        deliveries.upsert_latest_ratings(
            ratings_table, _create_failing_df(delivery_df), "second"
        )
    assert_same_rows(ratings_table.read(), first_batch)

    delivery_df.write.parquet(f"{tmp_path}/delivery")
    for delivery_id in ("second", "second", "second-under-another-name"):
        _run_cli(
            "merge-ratings",
            ratings=tmp_path / "delivery",
            table=ratings_table.path,
            delivery_id=delivery_id,
        )
    assert_same_rows(ratings_table.read(), first_batch[:2] + second_batch[2:])


def test_upsert_does_not_read_existing_data(spark, tmp_path):
    ratings_table = deliveries.get_latest_ratings_table(spark, str(tmp_path))
    deliveries.upsert_latest_ratings(
        ratings_table, table(spark, "ratings", [(1, 1, 3)]), "first"
    )
    for file in tmp_path.rglob("*.parquet"):
        file.write_bytes(b"damaged on purpose")
    deliveries.upsert_latest_ratings(
        ratings_table, table(spark, "ratings", [(1, 1, 4), (1, 1, 2)]), "second"
    )
    assert_same_rows(ratings_table.read_change("second"), [(1, 1, 4, None, None)])


def test_monthly_load_upserts_correction_with_same_row_count_and_skips_unchanged_month(
    spark, tmp_path
):
    ratings_table = deliveries.get_latest_ratings_table(spark, str(tmp_path))
    original, corrected = (
        (key, key, 3, None, parse_date("2023-10-05")) for key in (1, 2)
    )
    for row in (original, corrected, corrected):
        deliveries.load_ratings_by_month(
            ratings_table, table(spark, "ratings", [row]), parse_date("2023-10-01")
        )
    assert_same_rows(ratings_table.read(), [original, corrected])
    assert len(list(tmp_path.iterdir())) == 2


def test_incremental_profile_refresh_matches_all_facts_without_rewriting_full_parts(
    spark, tmp_path
):
    history = [*((1, n % 2, n) for n in range(20)), (2, 0, 1), (3, 1, None)]
    delivery = [*((1, 1, n) for n in range(9)), (2, 0, 1), (4, 0, 2), (99, 0, 2)]
    tables = make_rating_tables(
        spark,
        history + delivery,
        [(0, "A", "War"), (1,)],
        [(user, "F") for user in range(5)],
    )
    profile_table = deliveries.get_profile_table(spark, str(tmp_path))
    for delivery_id, rows in (
        ("history", history),
        ("delivery", delivery),
        ("delivery", delivery),
    ):
        deliveries.refresh_profiles(
            profile_table,
            replace(tables, ratings=table(spark, "ratings", rows)),
            delivery_id,
            part_size=4,
        )

    assert_same_rows(
        flatten_profiles(profile_table.read()),
        build_rating_facts(tables, *USER_COLUMNS, *ENTRY_FIELDS),
    )
    changes_df = profile_table.read_change("delivery")
    assert_same_rows(
        changes_df.filter("user_id > 1").select("user_id", "part", "n_entries"),
        [(2, 0, 2), (4, 0, 1)],
    )
    assert flatten_profiles(changes_df).filter("user_id = 1").count() <= 9 + 4


def test_page_jobs_read_html_directory_and_write_json_lines(spark, tmp_path):
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "7.html").write_text(
        "<p>Menu <main><p>The cat &amp; a dog <p></main>"
    )
    _run_cli(
        "small-words",
        "--html-files",
        pages=tmp_path / "pages",
        output=tmp_path / "shares",
        container="main",
        skip=0,
    )
    assert [
        json.loads(line)["ratio"] for line in read_json_lines(tmp_path / "shares")
    ] == [0.5, None]

    _run_cli(
        "cluster-page-words",
        "--html-files",
        pages=tmp_path / "pages",
        output=tmp_path / "clusters",
        k=2,
        epsilon=0,
    )
    words = {
        json.loads(line)["word"]
        for line in read_json_lines(tmp_path / "clusters" / "members")
    }
    start_words = {
        json.loads(line)["start_word"]
        for line in read_json_lines(tmp_path / "clusters" / "centers")
    }
    assert words == {"Menu", "The", "cat", "a", "dog"}
    assert len(start_words & words) == 2


def test_sweep_accepts_pages_and_alternative_distance_and_centroid_methods(
    spark, tmp_path
):
    table(spark, "pages", [(1, "u", "<p>moon moon <b>bird")]).write.parquet(
        f"{tmp_path}/pages"
    )
    options = {"distance": "halving", "centroid": "stride", "settings": "3,0,2"}
    _run_cli(
        "sweep",
        "--drop-empty",
        "--draw-occurrences",
        pages=tmp_path / "pages",
        output=tmp_path / "out",
        **options,
    )
    centers = map(
        json.loads, read_json_lines(tmp_path / "out" / "k3-epsilon0-max2" / "centers")
    )
    assert_same_rows(
        [
            (center["start_word"], center["center"], center["n_occurrences"])
            for center in centers
        ],
        [("bird", "bird", 1), ("moon", "momo", 2), ("moon", None, 0)],
    )
    with pytest.raises(SystemExit):
        _run_cli("sweep", output=tmp_path / "out")


def test_predefined_query_runs_by_name(spark, data_dir, tmp_path):
    _run_cli("query", "pearson", data=data_dir, output=tmp_path / "out")
    assert load_dataset(spark, f"{tmp_path}/out").columns == ["n", "r"]
    with pytest.raises(SystemExit):
        _run_cli("query", "nothing", data=data_dir)


def test_resumed_clustering_writes_cluster_members(spark, tmp_path):
    occurrences = [(0, None, word) for word in ("cat", "cat", "cot", "dog")]
    table(spark, "word_list", occurrences).write.parquet(f"{tmp_path}/words")
    table(spark, "start_centers", [(-1, "cxx"), (5, "dxx")]).write.parquet(
        f"{tmp_path}/centers"
    )
    paths = {name: tmp_path / name for name in ("words", "centers", "state")}
    _run_cli("cluster-words", **paths, stop_after=1)
    _run_cli("cluster-words", **paths, members=tmp_path / "members")
    assert_same_rows(
        [
            tuple(json.loads(line).values())
            for line in read_json_lines(tmp_path / "members")
        ],
        [("cat", 2, -1, "cat"), ("cot", 1, -1, "cat"), ("dog", 1, 5, "dog")],
    )
