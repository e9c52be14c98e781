"""Tests that streaming jobs update their tables incrementally and recover from failures without data loss or duplicates."""

from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from reelwords import cli
from reelwords.plans import streams
from reelwords.sources.keyed_table import KeyedTable
from reelwords.streaming import articles, ingest, tastes, viewing, word_labels
from reelwords.streaming.running import read_file_stream
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    parse_date,
    parse_utc_timestamp,
    make_rating_tables,
    runs,
    table,
)

JANUARY = parse_utc_timestamp("2023-01-31 23:00:00")
FEBRUARY = parse_utc_timestamp("2023-02-01 01:00:00")
MOVIES = [(1, "Alpha", "Horror"), (2, "Beta", "War"), (3, "Gamma", None)]
USERS = [(1, "F", 25, 12), (2, "M", 25, 2), (3, "M", 1, None)]


class StreamingJobHarness:
    """Test harness that appends rows to a table's input directory and runs a streaming job after each write."""

    def __init__(self, spark, base_dir, table_name, start):
        self.spark = spark
        self.name = table_name
        self.start = start
        self.inbox = str(base_dir / "inbox")
        self.output = str(base_dir / "output")

    def _catch_up(self):
        self.start(
            read_file_stream(self.spark, self.inbox, self.name), self.output
        ).awaitTermination()

    def deliver(self, *rows, interrupted=False):
        """Append ``rows`` to the input directory and run the job to completion.

        With ``interrupted``, the job fails after its first upsert, before Spark commits the batch, and is restarted.
        """
        table(self.spark, self.name, rows).write.parquet(self.inbox, mode="append")
        if interrupted:
            original_upsert = KeyedTable.upsert

            def upsert_then_fail(*args):
                original_upsert(*args)
                raise RuntimeError("on purpose")

            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="on purpose"
            ):
                patch.setattr(KeyedTable, "upsert", upsert_then_fail)
                self._catch_up()
        self._catch_up()


def _create_ratings_harness(spark, base_dir, start, **options):
    tables = make_rating_tables(spark, [], MOVIES, USERS)

    def start_query(stream_df, output_dir):
        return start(replace(tables, ratings=stream_df), output_dir, **options)

    return StreamingJobHarness(spark, base_dir, "ratings", start_query)


def test_late_arriving_rows_update_earlier_daily_views(spark, tmp_path):
    harness = _create_ratings_harness(spark, tmp_path, viewing.start_daily_views)
    daily_views = viewing.daily_views_table(spark, harness.output)
    harness.deliver(
        (1, 1, None, JANUARY, parse_date("2023-01-31")),
        (1, 1, 5, FEBRUARY, parse_date("2023-02-01")),
    )
    assert_same_rows(
        daily_views.read(),
        [(parse_date("2023-01-31"), 1, 0), (parse_date("2023-02-01"), 1, 0)],
    )

    late_date = parse_date("2024-01-01")
    harness.deliver(
        (2, 1, 3, JANUARY, late_date),
        (3, 1, 3, JANUARY, late_date),
        (2, 1, 3, None, late_date),
        interrupted=True,
    )
    assert_same_rows(
        daily_views.read(),
        [(parse_date("2023-01-31"), 2, 1), (parse_date("2023-02-01"), 1, 0)],
    )


def test_unranked_title_enters_top_k_when_top_rating_drops(spark, tmp_path):
    harness = _create_ratings_harness(
        spark, tmp_path, viewing.start_monthly_ranking, k=1
    )
    ranking = viewing.monthly_ranking_table(spark, harness.output)
    february_row = (parse_date("2023-02-01"), 25, 1, "Gamma", 1, 2.0)
    harness.deliver((1, 1, 5, JANUARY), (1, 2, 4, JANUARY), (1, 3, 2, FEBRUARY))
    assert_same_rows(
        ranking.read(),
        [(parse_date("2023-01-01"), 25, 1, "Alpha", 1, 5.0), february_row],
    )

    harness.deliver((2, 1, 1, JANUARY), interrupted=True)
    assert_same_rows(
        ranking.read(),
        [(parse_date("2023-01-01"), 25, 1, "Beta", 1, 4.0), february_row],
    )


def test_correlations_update_when_favourite_genre_changes(spark, tmp_path):
    harness = _create_ratings_harness(
        spark,
        tmp_path,
        tastes.start_correlation_study,
        occupations=[12],
        genres=["War"],
    )
    favourites = tastes.favourites_table(spark, harness.output)
    correlations = tastes.correlations_table(spark, harness.output)
    harness.deliver((1, 1), (1, 2), (2, 1), (3, 2), (404, 2))
    assert_same_rows(correlations.read(), [(12, "War", 2, 1, 0, 0, None)])

    harness.deliver((1, 2), (2, 3), interrupted=True)
    assert_same_rows(correlations.read(), [(12, "War", 2, 1, 1, 1, 1.0)])
    assert_same_rows(
        favourites.read_change("batch-1").drop("views"), [(1, "War", 2, 1, "Horror")]
    )


def test_out_of_order_fetch_does_not_overwrite_newer_fetch(spark, tmp_path):
    def make_html(text):
        return f'<div id="mw-content-text"><p>Facts<p>{text}</div>'

    harness = StreamingJobHarness(
        spark, tmp_path, "article_pages", articles.start_article_shares
    )
    harness.deliver(
        (1, "a", FEBRUARY, make_html("the cat")),
        (2, "b", JANUARY, make_html("on")),
        (3, "c", JANUARY, make_html("on")),
    )
    harness.deliver(
        (4, "a", JANUARY, make_html("old")),
        (5, "b", JANUARY, "gone"),
        (6, "c", FEBRUARY, None),
        interrupted=True,
    )
    assert_same_rows(
        articles.article_ratios_table(spark, harness.output).read().drop("fetched_at"),
        [("a", 1, 1, 2, 1, 0.5), ("b", 5, 0, 0, 0, None), ("c", 3, 1, 1, 1, 1.0)],
    )


def test_each_batch_is_labelled_with_centers_as_of_batch_start(spark, tmp_path):
    initial_centers = {0: "cxx", 1: "dxx", 2: "unusedunused"}
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        "word_list",
        lambda words_df, output_dir: word_labels.start_learning(
            words_df, initial_centers, output_dir
        ),
    )
    harness.deliver((1, None, "cat"), (2, None, "dog"), (3, None, ""))
    harness.deliver(
        (4, None, "cot"), (5, None, "cot"), (6, None, "dug"), interrupted=True
    )
    assert_same_rows(
        word_labels.read_learned_labels(spark, harness.output).select(
            "word_id", "cluster_id", "center", "distance"
        ),
        [
            (1, 0, "cxx", 2.0),
            (2, 1, "dxx", 2.0),
            (4, 0, "cat", 1.0),
            (5, 0, "cat", 1.0),
            (6, 1, "dog", 1.0),
        ],
    )
    assert word_labels.read_learned_centers(spark, initial_centers, harness.output) == {
        **initial_centers,
        0: "cot",
        1: "dog",
    }


@runs(streams.stream_word_kmeans, "medium_dir")
def test_streaming_kmeans_backfill_matches_six_batch_replay(result, medium_database):
    rows = medium_database.sql("SELECT word_id, word FROM word_list").fetchall()
    centers = dict(medium_database.sql("FROM start_centers").fetchall())
    min_id, max_id = min(rows)[0], max(rows)[0]
    batch_bounds = [
        min_id - 1,
        *(min_id + (max_id - min_id) * i // 6 for i in range(1, 7)),
    ]
    words_by_cluster, expected = defaultdict(list), []
    for batch_id in range(6):
        for word_id, word in rows:
            if word and batch_bounds[batch_id] < word_id <= batch_bounds[batch_id + 1]:
                nearest_id = brute_force.nearest_center(word, centers)
                words_by_cluster[nearest_id].append(word)
                expected.append(
                    (
                        word_id,
                        word,
                        f"batch-{batch_id}",
                        nearest_id,
                        centers[nearest_id],
                    )
                )
        centers |= {
            cluster_id: brute_force.centroid(words)
            for cluster_id, words in words_by_cluster.items()
        }
    assert len({row[2] for row in expected}) == 6
    assert_same_rows(result.drop_columns("distance"), expected)


def test_query_with_trigger_interval_keeps_processing_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    words_df = read_file_stream(spark, str(input_dir), "word_list")
    query = word_labels.start_labelling(
        words_df, {0: "cat", 1: "dog"}, output_dir, interval="100 milliseconds"
    )
    try:
        for row in ((1, None, "cot"), (2, None, "dog")):
            table(spark, "word_list", [row]).write.parquet(
                str(input_dir), mode="append"
            )
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_same_rows(
        word_labels.read_labelled_words(spark, output_dir),
        [(1, "cot", 0, 1.0), (2, "dog", 1, 0.0)],
    )


def test_ingest_writes_each_line_exactly_once_when_batch_is_replayed(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    command = ["stream-ingest", f"--inbox={input_dir}", f"--output={output_dir}"]
    # The malformed line is synthetic test data.
    (input_dir / "first.dat").write_text("1::2::3::0\nbroken\n")
    cli.main(command)

    # Delete the commit marker to simulate a crash immediately after the batch is written.
    for commit_marker in (output_dir / "checkpoint" / "commits").iterdir():
        commit_marker.unlink()
    (input_dir / "second.dat").write_text("1::2::3::0\n")
    cli.main(command)
    assert_same_rows(
        ingest.read_ingested_ratings(spark, str(output_dir)),
        [(1, 2, 3, parse_utc_timestamp("1970-01-01 00:00:00"))] * 2,
    )
    assert_same_rows(
        ingest.read_quarantined_lines(spark, str(output_dir)).drop("path"),
        [("broken", "field_count")],
    )
