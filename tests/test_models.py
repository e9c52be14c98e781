"""Test models trained on ratings against brute-force references and holdout data."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from reelwords.models import recommender
from reelwords.models.audiences import segment_users_by_genre
from reelwords.models.biases import bias_adjusted_ratings
from reelwords.models.favourites import predict_favourite_genres
from reelwords.models.recommender import recommend_movies
from reelwords.models.stars import predict_holdout_ratings
from reelwords.plans import predictions
from reelwords.plans.genres import FAVOURITE_GENRES_SQL, USER_GENRES_SQL
from reelwords.sources.folders import ScratchSpace
from reelwords.sources.tables import load_table
from tests.helpers import (
    assert_same_rows,
    parse_date,
    make_rating_tables,
    collect_rows,
    runs,
    table,
)

VALID_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating::DOUBLE AS rating, delivered_on >= '{predictions.HOLDOUT_START_DATE}' AS is_later
FROM ratings WHERE rating BETWEEN 1 AND 5
"""


def _reference_adjusted_ratings(database, iterations):
    ratings = database.sql(VALID_RATINGS_SQL).df()
    global_mean, user_bias = ratings.rating.mean(), 0

    def compute_damped_mean(residuals, key):
        return residuals.groupby(key).transform("sum") / (
            residuals.groupby(key).transform("size") + 10
        )

    for _ in range(iterations):
        movie_bias = compute_damped_mean(
            ratings.rating - global_mean - user_bias, ratings.movie_id
        )
        user_bias = compute_damped_mean(
            ratings.rating - global_mean - movie_bias, ratings.user_id
        )
    by_movie = ratings.assign(adjusted=global_mean + movie_bias).groupby("movie_id")
    return by_movie.agg({"rating": ["size", "mean"], "adjusted": "first"}).itertuples()


@runs(predictions.bias_adjusted_ratings)
def test_bias_adjusted_ratings_match_brute_force(result, database):
    assert_same_rows(result, _reference_adjusted_ratings(database, 10))


@pytest.mark.usefixtures("no_broadcasts")
def test_bias_adjusted_ratings_match_brute_force_without_broadcast(
    spark, data_dir, database
):
    adjusted_df = bias_adjusted_ratings(
        load_table(spark, data_dir, "ratings"), iterations=3
    )
    assert_same_rows(adjusted_df, _reference_adjusted_ratings(database, 3))


@runs(predictions.predict_ratings, "medium_dir")
def test_predicted_ratings_beat_movie_mean_baseline_on_holdout(result, medium_database):
    ratings = medium_database.sql(VALID_RATINGS_SQL).df()
    train = ratings[~ratings.is_later]
    holdout = ratings[ratings.is_later]
    predicted = result.to_pandas()
    actual = holdout.groupby(["user_id", "movie_id"], as_index=False).rating.agg(
        ["size", "mean"]
    )
    assert_same_rows(
        predicted.drop(columns="predicted").itertuples(False), actual.itertuples(False)
    )
    assert predicted.predicted.between(1, 5).all()

    holdout = holdout.merge(predicted)
    movie_means = holdout.movie_id.map(train.groupby("movie_id").rating.mean()).fillna(
        train.rating.mean()
    )
    assert np.linalg.norm(holdout.predicted - holdout.rating) < 0.95 * np.linalg.norm(
        movie_means - holdout.rating
    )


def test_holdout_ratings_do_not_leak_into_predictions(spark):
    train = [
        (*rating, None, parse_date("2020-01-01"))
        for rating in ((1, 1, 2), (2, 2, 2), (2, 2, 9))
    ]
    holdout = [
        (user, movie, 5, None, parse_date("2021-01-01"))
        for user, movie in ((1, 1), (1, 2), (1, 77), (88, 1))
    ]
    movies_df = table(spark, "movies", [(1, "A", "War|War"), (2, "B", None)])
    predictions_df = predict_holdout_ratings(
        table(spark, "ratings", train + holdout), movies_df, parse_date("2021-01-01")
    )
    assert_same_rows(predictions_df, [(*row[:2], 1, 5.0, 2.0) for row in holdout])


def _group_recommendations_by_user(recommendations):
    movies_by_user = defaultdict(list)
    for user, rank, movie in sorted(collect_rows(recommendations)):
        assert rank == len(movies_by_user[user]) + 1
        movies_by_user[user].append(movie)
    return movies_by_user


@runs(predictions.recommend_movies, "medium_dir")
def test_recommendations_beat_popularity_baseline_on_holdout(result, medium_database):
    seen, holdout = defaultdict(set), defaultdict(set)
    ratings = medium_database.sql(
        "SELECT user_id, movie_id, delivered_on FROM ratings"
    ).fetchall()
    for user, movie, delivered_on in ratings:
        (seen if delivered_on < predictions.HOLDOUT_START_DATE else holdout)[user].add(
            movie
        )
    viewer_counts = Counter(movie for movies in seen.values() for movie in movies)
    ranked_movies = sorted(
        viewer_counts, key=lambda movie: (-viewer_counts[movie], movie)
    )

    recommendations = _group_recommendations_by_user(result)
    assert recommendations.keys() == seen.keys()
    assert all(
        len(set(movies) & set(ranked_movies) - seen[user]) == len(movies) == 10
        for user, movies in recommendations.items()
    )
    hits = sum(
        len(holdout[user].intersection(movies))
        for user, movies in recommendations.items()
    )
    baseline = {
        user: [movie for movie in ranked_movies if movie not in movies][:10]
        for user, movies in seen.items()
    }
    assert hits > 1.1 * sum(
        len(holdout[user].intersection(movies)) for user, movies in baseline.items()
    )


def test_recommendations_exclude_seen_movies_before_taking_top_k(spark):
    seen = {1: range(8), 2: range(7), 3: [6], 4: [5, 6], 5: [5, 6], 6: [0, 0]}
    ratings_df = table(
        spark,
        "ratings",
        [(user, movie) for user, movies in seen.items() for movie in movies],
    )
    assert _group_recommendations_by_user(
        recommend_movies(ratings_df, k=3, n_tastes=1, passes=1)
    ) == {
        2: [7],
        3: [5, 0, 1],
        4: [0, 1, 2],
        5: [0, 1, 2],
        6: [6, 5, 1],
    }


@pytest.mark.usefixtures("no_broadcasts")
def test_recommends_unseen_movie_rated_by_similar_users(spark):
    unseen_by_user = {
        user: user % 11 + (110 if user % 3 == 0 else 0) for user in range(150)
    }
    rows = [
        (user, unseen - unseen % 11 + offset)
        for user, unseen in unseen_by_user.items()
        for offset in range(11)
        if offset != unseen % 11
    ]
    recommendations = _group_recommendations_by_user(
        recommend_movies(table(spark, "ratings", rows), k=1, n_tastes=2, passes=3)
    )
    assert recommendations == {user: [movie] for user, movie in unseen_by_user.items()}


def test_recommender_is_independent_of_block_size_and_does_not_store_user_factors(
    spark, monkeypatch
):
    original_store = ScratchSpace.store
    stored_column_sets = []

    def spy_on_store(scratch, frame, *options):
        stored_column_sets.append(set(frame.columns))
        return original_store(scratch, frame, *options)

    monkeypatch.setattr(ScratchSpace, "store", spy_on_store)
    for name, value in {
        "_BLOCK_USERS": 1,
        "_SLAB_MOVIES": 1,
        "_LISTED_USERS": 1,
    }.items():
        monkeypatch.setattr(recommender, name, value)
    ratings_df = table(
        spark,
        "ratings",
        [(user << 40, -movie) for user in range(6) for movie in range(user + 1)],
    )
    recommendations = _group_recommendations_by_user(
        recommend_movies(ratings_df, k=2, n_tastes=1, passes=1)
    )
    assert recommendations == {
        user << 40: [-movie for movie in range(user + 1, 6)][:2] for user in range(5)
    }
    assert not any({"user_id", "taste_0"} <= columns for columns in stored_column_sets)


@runs(predictions.predict_favourite_genre, "medium_dir")
def test_predicted_favourite_genres_beat_majority_class_baseline(
    result, medium_database
):
    rows = collect_rows(result)
    labels_sql = f"SELECT user_id, genre FROM viewers LEFT JOIN ({FAVOURITE_GENRES_SQL}) USING (user_id)"
    assert_same_rows([row[:2] for row in rows], medium_database.sql(labels_sql))
    label_counts = Counter(genre for _, genre, _ in rows if genre)
    assert {predicted for _, _, predicted in rows} <= label_counts.keys()
    assert sum(genre == predicted for _, genre, predicted in rows) >= 1.2 * max(
        label_counts.values()
    )


def test_favourite_genre_prediction_has_no_target_leakage(spark):
    ids = range(12)
    tables = make_rating_tables(
        spark,
        [(n, n) for n in ids],
        [(n, "A", f"Genre {n}") for n in ids],
        [*((n, None, n, n) for n in ids), (99,)],
    )
    rows = collect_rows(predict_favourite_genres(tables))
    assert len(rows) == 13
    assert all(predicted not in (None, actual) for _, actual, predicted in rows)


def _check_and_get_centroid_distances(clusters, database):
    """Verify genre counts and distances, then return each user's genre shares and distances to the assigned and all centroids."""
    clusters = clusters.to_pandas().set_index("user_id").sort_index()
    user_genres = database.sql(USER_GENRES_SQL).df()
    counts = pd.crosstab(user_genres.user_id, user_genres.genre)
    assert clusters.n_pieces.to_dict() == counts.sum(axis=1).to_dict()
    shares = counts.div(clusters.n_pieces, axis=0)
    by_cluster = shares.groupby(clusters.cluster_id)
    assigned_distances = np.linalg.norm(shares - by_cluster.transform("mean"), axis=1)
    assert clusters.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-9)
    return (
        shares,
        assigned_distances,
        np.linalg.norm(
            shares.to_numpy()[:, None] - by_cluster.mean().to_numpy(), axis=2
        ),
    )


@runs(predictions.viewer_taste_clusters, "medium_dir")
def test_user_segments_meet_explained_variance_threshold(result, medium_database):
    shares, assigned_distances, distance_matrix = _check_and_get_centroid_distances(
        result, medium_database
    )
    assert distance_matrix.shape[1] == 10
    assert (assigned_distances**2).sum() <= 0.7 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()
    assert (assigned_distances <= distance_matrix.min(axis=1) + 1e-12).mean() >= 0.95


def test_segmentation_separates_users_by_rare_genres(spark):
    rng = np.random.default_rng(1)
    counts = np.zeros((1_200, 74), int)
    for user, genre_counts in enumerate(counts):
        genre_counts[rng.choice(64, 10, replace=False)] = 1
        genre_counts[64 + user % 10] = 15
    ratings = [
        (user, movie)
        for user, movie in np.argwhere(counts).tolist()
        for _ in range(counts[user, movie])
    ]
    movies = [(movie, "A", f"Genre {movie}") for movie in range(74)]
    clusters_df = segment_users_by_genre(
        make_rating_tables(spark, ratings, movies, [(user,) for user in range(1_200)])
    )
    _, _, cluster_ids, distances = map(
        np.array, zip(*sorted(collect_rows(clusters_df)))
    )

    shares = counts / 25
    centroids = np.array(
        [
            shares[cluster_ids == cluster].mean(axis=0)
            for cluster in np.unique(cluster_ids)
        ]
    )
    assert (distances**2).sum() <= 0.7 * ((shares - shares.mean(axis=0)) ** 2).sum()
    assert (
        np.isclose(
            distances, np.linalg.norm(shares[:, None] - centroids, axis=2).min(axis=1)
        ).mean()
        >= 0.95
    )
