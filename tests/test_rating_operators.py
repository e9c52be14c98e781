"""Test rating operators on small hand-written tables, and their statistical estimates on larger datasets."""

import random
import re
import statistics
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from reelwords.operators import (
    co_ratings,
    cohorts,
    correlation,
    genres,
    profiles,
    rankings,
)
from reelwords.operators.co_ratings import find_co_rated_pairs
from reelwords.plans import correlations as correlation_plans
from reelwords.plans import ratings as rating_plans
from reelwords.sources.tables import create_local_dataframe
from tests.helpers import (
    assert_same_rows,
    get_query_plan,
    make_rating_tables,
    collect_rows,
    runs,
)

USERS = [
    (1, "F", 1, 12),
    (2, "M", 25, 12),
    (3, "F", 25, 9),
    (4, "M", 35, 4),
    (5, "F", 56, 2),
    (6, "M", 45, 15),
]
MOVIES = [
    (10, "Alpha", "Fantasy|Horror"),
    (20, "Beta", "Horror"),
    (30, "Gamma", "Documentary"),
    (40, "Delta", "Children's|Fantasy"),
    (50, "Unseen", "Film-Noir"),
]
RATINGS = [
    *[(1, 10, 4), (1, 40, 5), (2, 10, 5), (2, 40, 3), (3, 10, 3)],
    *[(3, 20, 4), (4, 30, 2), (5, 20, 1), (5, 30, 5), (5, 99, 5)],
]


@pytest.fixture(scope="module")
def tables(spark):
    return make_rating_tables(spark, RATINGS, MOVIES, USERS)


def test_employed_adult_views_count_ratings_not_movies(tables):
    assert collect_rows(cohorts.employed_adult_views(tables)) == [(5, 4)]
    assert collect_rows(
        cohorts.employed_adult_views(tables, not_employed=(2, 4, 9, 12))
    ) == [(0, 0)]


def test_top_movie_lists_are_ordered_by_group_then_mean_then_title(tables):
    assert collect_rows(
        rankings.collect_top_movie_lists(rankings.top_movies(tables, k=2))
    ) == [
        (1, [("Delta", 5), ("Alpha", 4)]),
        (25, [("Alpha", 4), ("Beta", 4)]),
        (35, [("Gamma", 2)]),
        (56, [("Gamma", 5), ("Beta", 1)]),
    ]


def test_favourite_genre_ties_are_broken_alphabetically(tables):
    assert_same_rows(
        genres.compute_favourite_genres(tables).select("user_id", "genre"),
        [
            (1, "Fantasy"),
            (2, "Fantasy"),
            (3, "Horror"),
            (4, "Documentary"),
            (5, "Documentary"),
        ],
    )


def test_correlation_study_counts_full_population_and_includes_unobserved_pairs(tables):
    study_df = correlation.compute_correlation_study(
        correlation.build_user_population(tables), [9, 15], ["Horror", "War"]
    )
    assert_same_rows(
        study_df,
        [
            (9, "Horror", 5, 1, 1, 1, 1.0),
            (9, "War", 5, 1, 0, 0, None),
            (15, "Horror", 5, 0, 1, 0, None),
            (15, "War", 5, 0, 0, 0, None),
        ],
    )


def test_correlation_matrix_matches_correlation_study(tables):
    population_df = correlation.build_user_population(tables)
    study_df = correlation.compute_correlation_study(
        population_df, [2, 4, 9, 12], ["Documentary", "Fantasy", "Horror"]
    )
    assert_same_rows(correlation.compute_correlation_matrix(population_df), study_df)


def test_correlation_study_returns_all_pairs_for_empty_population(spark):
    empty_df = create_local_dataframe(spark, [], "occupation int, genre string")
    assert_same_rows(
        correlation.compute_correlation_study(empty_df).select("n", "r"),
        [(0, None)] * 25,
    )


def test_pearson_on_per_rating_indicator_pairs(tables):
    pairs_df = correlation.build_indicator_pairs(
        correlation.build_rating_population(tables), 12, "Fantasy"
    )
    assert_same_rows(correlation.pearson(pairs_df), [(9, 0.1**0.5)])


def test_pearson_accepts_numeric_columns_and_returns_null_for_zero_variance(spark):
    xs, ys = [1.0, 2.0, 4.0], [9.0, 3.0, 2.5]
    rows = [
        *((1, x, y) for x, y in zip(xs, ys)),
        (1, 100.0, None),
        (2, 0.1, 1.0),
        (2, 0.1, 2.0),
        (3, None, 1.0),
    ]
    result_df = correlation.pearson(
        create_local_dataframe(spark, rows, "study int, x double, y double"),
        by=["study"],
    )
    assert_same_rows(
        result_df, [(1, 3, statistics.correlation(xs, ys)), (2, 2, None), (3, 0, None)]
    )


def test_confidence_intervals_match_row_level_bootstrap(spark):
    rows = (
        [(1, "a")] * 30
        + [(1, "b")] * 50
        + [(2, "a")] * 4
        + [(2, "b")] * 150
        + [(3, "a")] * 40
    )
    population_df = create_local_dataframe(spark, rows, "occupation int, genre string")
    study_df = correlation.compute_correlation_study(population_df, [1, 2, 9], ["a"])
    bounds = {
        row.occupation: [row.r_low, row.r_high]
        for row in correlation.add_confidence_intervals(study_df).collect()
    }

    indicators = np.array(
        [(occupation == 1, genre == "a") for occupation, genre in rows], dtype=float
    )
    resamples = np.random.default_rng(0).choice(indicators, (3_000, len(indicators)))
    expected = np.quantile(
        [np.corrcoef(resample.T)[0, 1] for resample in resamples], [0.025, 0.975]
    )
    assert bounds[1] == pytest.approx(expected, abs=0.02)
    assert bounds[2] == bounds[9] == [None, None]


@runs(correlation_plans.correlation_intervals, "medium_dir")
def test_confidence_intervals_contain_point_estimates(result):
    assert len(result) == 25
    for *_, n_both, r, r_low, r_high in collect_rows(result):
        assert r_low < r < r_high if n_both >= 5 else r_low is r_high is None


@runs(rating_plans.approx_cohort_reach, "medium_dir")
def test_approx_cohort_reach_is_within_tolerance_of_exact_counts(
    result, medium_database
):
    exact_counts = medium_database.sql(rating_plans.EXACT_COHORT_REACH_SQL).fetchall()
    estimates = {row[:2]: row[2:] for row in collect_rows(result)}
    assert estimates == {
        (age, occupation): (
            n_views,
            pytest.approx(n_users, rel=0.05, abs=2),
            pytest.approx(n_movies, rel=0.05, abs=2),
        )
        for age, occupation, n_views, n_users, n_movies in exact_counts
    }


def test_merging_duplicate_sketches_doubles_views_but_not_distinct_counts(tables):
    sketches_df = cohorts.build_cohort_sketches(tables)
    reach_df = cohorts.estimate_cohort_reach(
        sketches_df.unionByName(sketches_df)
    ).filter("age = 25")
    assert_same_rows(
        reach_df, [(25, 12, 4, 1, 2), (25, 9, 4, 1, 2), (25, None, 8, 2, 3)]
    )


def test_oversized_profile_is_split_into_parts_without_data_loss(spark):
    ratings = [
        *[(1, 0, 5)] * 150,
        *((1, movie, movie % 5) for movie in range(150)),
        (2, 999, None),
    ]
    movies = [*((movie, f"Title {movie}", "War") for movie in range(150)), (999,)]
    nested_df = profiles.nest_profiles(
        make_rating_tables(spark, ratings, movies, [(1, "F", 25, 4), (2,)]),
        part_size=32,
    )
    entries = [(f"Title {movie}", rating, "War") for _, movie, rating in ratings[:-1]]

    assert nested_df.agg(F.max(size("ratings"))).first()[0] <= 2 * 32
    parts_df = nested_df.filter("user_id = 1").select("n_parts", "part", "n_ratings")
    assert_same_rows(parts_df, [(10, n, 300) for n in range(10)])
    assert_same_rows(
        profiles.flatten_profiles(nested_df),
        [*((1, "F", 25, 4, *entry) for entry in entries), (2, *[None] * 6)],
    )
    assert_same_rows(
        profiles.merge_profile_parts(nested_df).select(
            "user_id", "n_ratings", "ratings"
        ),
        [(1, 300, sorted(entries)), (2, 1, [(None, None, None)])],
    )


def test_unmatched_ratings_do_not_split_profile(spark):
    ratings = [(1, movie, 3) for movie in range(500)]
    nested_df = profiles.nest_profiles(
        make_rating_tables(spark, ratings, MOVIES, USERS), part_size=32
    )
    assert_same_rows(
        nested_df.select("user_id", "n_parts", "part", "n_ratings", size("ratings")),
        [(1, 1, 0, 5, 5)],
    )


def _generate_skewed_scores():
    rng = random.Random(3)
    scores = {(0, movie): rng.choice([1, 2.5, 10 / 3]) for movie in range(60)}
    for user in range(1, 70):
        scores[user, 0] = rng.randint(1, 5)
        scores[user, 1] = 10 / 3
        scores.update(
            {
                (user, movie): rng.randint(1, 15) / 3
                for movie in rng.sample(range(2, 25), 4)
            }
        )
    return scores


@pytest.mark.parametrize(
    "settings",
    [{}, {"split_above": 8, "block_work": 300}],
    ids=["whole", "split, with the hot user aside"],
)
def test_co_rated_pairs_match_brute_force(spark, settings):
    scores = _generate_skewed_scores()
    users_by_movie = defaultdict(set)
    for user, movie in scores:
        users_by_movie[movie].add(user)
    expected = []
    for a, b in combinations(sorted(users_by_movie), 2):
        xs, ys = (
            [
                scores[user, movie]
                for user in sorted(users_by_movie[a] & users_by_movie[b])
            ]
            for movie in (a, b)
        )
        if len(xs) >= 4:
            has_variance = len(set(xs)) > 1 and len(set(ys)) > 1
            expected.append(
                (
                    a,
                    b,
                    len(xs),
                    statistics.correlation(xs, ys) if has_variance else None,
                )
            )

    rows = [(*key, float(score)) for key, score in scores.items()]
    scores_df = create_local_dataframe(
        spark, rows, "user_id bigint, movie_id bigint, score double"
    )
    pairs_df = find_co_rated_pairs(scores_df, min_users=4, **settings)
    assert_same_rows(pairs_df, expected)
    assert set(
        re.findall(r"Exchange .*, (\d+)\), [A-Z]", get_query_plan(pairs_df, "simple"))
    ) == {"3"}


def test_co_rated_pairs_scale_partitions_with_workload_without_replicating_history_within_task(
    spark, monkeypatch
):
    monkeypatch.setattr(co_ratings, "_TASK_WORK", 10)
    rows = [
        (user, movie << 40, float(user * (-1) ** movie))
        for user in range(10)
        for movie in range(4)
    ]
    pairs_df = find_co_rated_pairs(
        create_local_dataframe(
            spark, rows, "user_id bigint, movie_id bigint, score double"
        ),
        block_work=5,
    )
    plan = get_query_plan(pairs_df, "simple")
    assert ", 8), REPARTITION_BY_NUM" in plan and "Generate" not in plan
    assert_same_rows(
        pairs_df,
        [
            (a << 40, b << 40, 10, (-1.0) ** (a + b))
            for a, b in combinations(range(4), 2)
        ],
    )


def test_not_null_filter_applies_only_to_tables_containing_column(spark):
    tables = make_rating_tables(
        spark, [(1, 1, None), (1, 1, 3)], [(1, None), (2, "A")], [(1, None, 25)]
    )
    filtered = tables.having("rating", "title")
    assert [
        df.count() for df in (filtered.ratings, filtered.movies, filtered.users)
    ] == [1, 1, 1]
