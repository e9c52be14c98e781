"""Tests for data skew handling and the query plan properties required to scale."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import desc

from reelwords import scaling
from reelwords.operators.cohorts import build_cohort_views_cube
from reelwords.plans import (
    clustering,
    correlations,
    genres,
    pages,
    rankings,
    ratings,
    spelling,
    texts,
)
from reelwords.scaling import (
    SALT_COLUMN,
    Salting,
    can_broadcast,
    hot_values,
    lookup_join,
    add_global_row_number,
    repeated_lookup,
)
from tests.helpers import assert_same_rows, get_query_plan, make_rating_tables, settings


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows are duplicates with key 7, and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id END AS key"
    return spark.range(0, 600, numPartitions=12).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS value"
    )


@pytest.fixture
def labels(spark):
    return spark.range(300).selectExpr("id div 2 AS key", "id AS label")


def test_salting_distributes_hot_key_rows(spark):
    df = spark.range(600).selectExpr("if(id % 3 = 0, 7, id) AS key", "id AS value")
    salting = replace(Salting.measure(df, "key"), n_salts=4)
    assert salting.hot_values == (7,)
    assert (
        max(
            row["count"]
            for row in salting.split(df).groupBy("key", SALT_COLUMN).count().collect()
        )
        < 100
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_aqe_skew_join_splits_duplicate_hot_key_rows(spark):
    df = spark.range(0, 60_000, numPartitions=12).selectExpr(
        "if(id % 500 = 0, id, 7) AS key"
    )
    aqe_conf = {
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "advisoryPartitionSizeInBytes": "1k",
    }
    aqe_conf |= {"skewJoin.skewedPartitionFactor": "2"}
    with settings(
        spark, {f"spark.sql.adaptive.{name}": value for name, value in aqe_conf.items()}
    ):
        joined_df = lookup_join(df, df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 60_000 and "skew=true" in get_query_plan(
            joined_df
        )


def test_hot_values_are_cached_for_all_id_columns_in_one_scan(spark, tmp_path):
    spark.range(600).selectExpr(
        "if(id % 3 = 0, 7, id) AS user_id", "id % 2 AS movie_id"
    ).write.parquet(f"{tmp_path}/t")
    df = spark.read.parquet(f"{tmp_path}/t")
    assert hot_values(df, "user_id") == (7,)
    for file in tmp_path.glob("t/*.parquet"):
        file.write_bytes(b"")
    assert sorted(hot_values(df, "movie_id")) == [0, 1]


@pytest.mark.usefixtures("no_broadcasts")
def test_filter_is_pushed_down_through_salted_joins(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_query_plan(
            ratings.rating_facts(spark, data_dir).filter("rating = 5 and movie_id = 7")
        )
    [pushed_filters] = [
        line
        for line in plan.splitlines()
        if line.startswith("PushedFilters") and "rating" in line
    ]
    assert (
        SALT_COLUMN in plan
        and "EqualTo(rating,5)" in pushed_filters
        and "EqualTo(movie_id,7)" in pushed_filters
    )


def test_can_broadcast_rejects_exploded_table(labels):
    assert can_broadcast(labels) and not can_broadcast(
        labels.selectExpr("key", "explode(sequence(0, label))")
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(skewed, labels, how):
    joined_df = lookup_join(skewed, labels, "key", how)
    assert "Broadcast" not in get_query_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(labels, "key", how))


@pytest.mark.usefixtures("no_broadcasts")
def test_repeated_lookup_shuffles_only_lookup_table(skewed, labels):
    with repeated_lookup(skewed, labels, "key") as join:
        assert_same_rows(join(labels), skewed.join(labels, "key"))
        assert get_query_plan(join(labels), "simple").count("ENSURE_REQUIREMENTS") == 1


def test_lookup_join_broadcasts_small_table(skewed, labels):
    assert "BroadcastHashJoin" in get_query_plan(lookup_join(skewed, labels, "key"))


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    numbered_df = add_global_row_number(spark.range(100), [desc("id")], "place")
    assert_same_rows(numbered_df, [(value, 100 - value) for value in range(100)])


def test_top_movies_prunes_columns_and_limits_before_shuffle(spark, data_dir):
    plan = get_query_plan(rankings.top_movies(spark, data_dir))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:int>" in plan
    assert "ReadSchema: struct<user_id:bigint,age:int>" in plan
    assert "row_number(), 10, Partial" in plan


def test_cohort_filter_is_pushed_down(spark, data_dir):
    assert "Not(In(occupation" in get_query_plan(
        ratings.employed_adult_views(spark, data_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        ratings.cohort_views_cube,
        genres.favourite_genres,
        correlations.correlation_matrix,
        texts.small_word_histogram,
        spelling.word_distances,
        spelling.nearest_known_word,
    ],
)
def test_query_avoids_python_udfs_and_uses_equi_joins(spark, data_dir, query):
    plan = get_query_plan(query(spark, data_dir))
    assert not [
        operator
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
        if operator in plan
    ]


@pytest.mark.parametrize(
    ("query", "costly_step"),
    [
        (texts.tokenize, "regexp_replace("),
        (texts.small_word_ratio, "regexp_replace("),
        (texts.small_word_distribution, "regexp_replace("),
        (texts.small_word_histogram, "regexp_replace("),
        (pages.small_words_by_section, "ArrowEvalPython"),
        (pages.page_vocabulary, "ArrowEvalPython"),
        (clustering.center_shift, "MapInArrow"),
    ],
)
def test_optimizer_does_not_duplicate_costly_step(spark, data_dir, query, costly_step):
    assert get_query_plan(query(spark, data_dir), "simple").count(costly_step) == 1


def test_cube_scales_partitions_with_row_count_and_avoids_sort_merge_join(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(scaling, "_TASK_ROWS", 5)
    views = [
        (user_id, movie_id, 4) for user_id in range(20) for movie_id in (0, user_id)
    ]
    users = [(user_id, "F", 25, user_id % 2) for user_id in range(20)]
    cube_df = build_cohort_views_cube(
        make_rating_tables(spark, views, [(movie_id,) for movie_id in range(20)], users)
    )
    plan = get_query_plan(cube_df, "simple")
    assert plan.count(", 8), REPARTITION_BY_NUM") == 2 and "SortMergeJoin" not in plan
    expected = [
        (6, None, None, 0, 20, 10, 10, 4.0),
        (6, None, None, 1, 20, 10, 11, 4.0),
    ]
    assert_same_rows(
        cube_df.filter("rolled_up >= 6"),
        [*expected, (7, None, None, None, 40, 20, 20, 4.0)],
    )
