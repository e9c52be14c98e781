"""Test that every query with a SQL equivalent returns the same rows and types as DuckDB."""

import pytest

from reelwords.plans import (
    clustering,
    correlations,
    genres,
    pages,
    rankings,
    ratings,
    raw_files,
    spelling,
    streams,
    texts,
)
from tests.helpers import assert_same_rows, runs

EQUIVALENT_SQL = {
    raw_files.read_ratings: raw_files.VALID_RATING_LINES_SQL,
    raw_files.read_movies: raw_files.VALID_MOVIE_LINES_SQL,
    raw_files.read_users: raw_files.VALID_USER_LINES_SQL,
    raw_files.validate_rating_files: raw_files.INVALID_LINES_SQL,
    raw_files.screen_rating_files_job: raw_files.LINE_OUTCOMES_SQL,
    raw_files.prepare_profiles_job: raw_files.LINE_PROFILES_SQL,
    raw_files.employed_adult_views_job: raw_files.LINE_EMPLOYED_ADULT_VIEWS_SQL,
    raw_files.top_movie_lists_job: raw_files.LINE_TOP_MOVIE_LISTS_SQL,
    raw_files.correlation_study_job: raw_files.LINE_CORRELATION_STUDY_SQL,
    raw_files.ratings_report_job: raw_files.RATINGS_REPORT_SQL,
    ratings.ratings_with_movies: ratings.RATINGS_WITH_MOVIES_SQL,
    ratings.rating_facts: ratings.RATING_FACTS_SQL,
    ratings.user_profiles: ratings.USER_PROFILES_SQL,
    ratings.flatten_profiles: ratings.FLATTENED_PROFILES_SQL,
    ratings.refresh_user_profiles: ratings.REFRESHED_PROFILES_SQL,
    ratings.upsert_latest_ratings: ratings.LATEST_RATINGS_SQL,
    ratings.employed_adults: ratings.EMPLOYED_ADULTS_SQL,
    ratings.employed_adult_views: ratings.EMPLOYED_ADULT_VIEWS_SQL,
    ratings.cohort_views_cube: ratings.COHORT_VIEWS_CUBE_SQL,
    ratings.ratings_integrity_audit: ratings.INTEGRITY_AUDIT_SQL,
    ratings.duplicate_movie_entries: ratings.DUPLICATE_MOVIE_ENTRIES_SQL,
    rankings.average_ratings: rankings.AVERAGE_RATINGS_SQL,
    rankings.top_movies: rankings.TOP_MOVIES_SQL,
    rankings.top_movies_by_occupation: rankings.TOP_MOVIES_BY_OCCUPATION_SQL,
    rankings.top_movie_lists: rankings.TOP_MOVIE_LISTS_SQL,
    rankings.top_movies_by_genre: rankings.TOP_MOVIES_BY_GENRE_SQL,
    rankings.top_movies_damped: rankings.TOP_MOVIES_DAMPED_SQL,
    genres.user_genres: genres.USER_GENRES_SQL,
    genres.favourite_genres: genres.FAVOURITE_GENRES_SQL,
    genres.genre_lift_by_occupation: genres.GENRE_LIFT_SQL,
    correlations.pearson: correlations.PEARSON_SQL,
    correlations.pearson_by_study: correlations.PEARSON_BY_STUDY_SQL,
    correlations.indicator_pairs: correlations.INDICATOR_PAIRS_SQL,
    correlations.occupation_genre_correlation: correlations.TRIAL_CORRELATION_SQL,
    correlations.correlation_matrix: correlations.CORRELATION_MATRIX_SQL,
    correlations.correlation_matrix_per_rating: correlations.CORRELATION_MATRIX_PER_RATING_SQL,
    correlations.demographic_genre_correlation: correlations.DEMOGRAPHIC_CORRELATION_SQL,
    correlations.occupation_movie_correlation: correlations.OCCUPATION_MOVIE_CORRELATION_SQL,
    correlations.movie_similarity: correlations.MOVIE_SIMILARITY_SQL,
    pages.read_html_pages: pages.PAGE_CHECKSUMS_SQL,
    texts.tokenize: texts.TOKENS_SQL,
    texts.small_word_ratio: texts.SMALL_WORD_RATIO_SQL,
    texts.small_word_distribution: texts.SMALL_WORD_DISTRIBUTION_SQL,
    texts.small_word_histogram: texts.SMALL_WORD_HISTOGRAM_SQL,
    texts.read_word_rows: texts.WORD_ROWS_SQL,
    texts.save_load_word_rows: texts.WORD_ROW_LENGTHS_SQL,
    spelling.hamming_distances: spelling.HAMMING_DISTANCES_SQL,
    spelling.word_distances: spelling.MEAN_DISTANCES_SQL,
    spelling.word_distances_halving: spelling.HALVING_DISTANCES_SQL,
    spelling.word_distances_best_padded: spelling.BEST_PADDED_DISTANCES_SQL,
    spelling.distance_length_bias: spelling.DISTANCE_LENGTH_BIAS_SQL,
    spelling.similar_word_pairs: spelling.SIMILAR_WORD_PAIRS_SQL,
    clustering.assign_clusters: clustering.ASSIGNED_WORDS_SQL,
    clustering.cluster_centroids: clustering.MODE_CENTROIDS_SQL,
    clustering.cluster_centroids_stride: clustering.STRIDE_CENTROIDS_SQL,
    clustering.center_shift: clustering.CENTER_SHIFT_SQL,
    clustering.cluster_quality: clustering.CLUSTER_QUALITY_SQL,
    clustering.cluster_heading_agreement: clustering.HEADING_AGREEMENT_SQL,
    streams.stream_ingest_ratings: streams.INGESTED_RATINGS_SQL,
    streams.stream_employed_adult_views: streams.DAILY_VIEWS_SQL,
    streams.stream_top_movies: streams.MONTHLY_TOP_MOVIES_SQL,
    streams.stream_favourite_genres: streams.FAVOURITE_MARGINS_SQL,
    streams.stream_correlation_study: streams.STUDY_CORRELATIONS_SQL,
    streams.stream_assign_clusters: streams.LABELLED_WORDS_SQL,
}

# One query per join pattern the operators use for tables that may be too large to broadcast.
QUERIES_WITH_JOINS = (
    raw_files.validate_rating_files,
    raw_files.employed_adult_views_job,
    ratings.rating_facts,
    ratings.duplicate_movie_entries,
    rankings.top_movies_damped,
    genres.user_genres,
    correlations.occupation_movie_correlation,
)


def _type_names(table):
    return [
        str(field.type).partition("<")[0].partition("[")[0] for field in table.schema
    ]


@pytest.mark.parametrize(
    "sql",
    [
        pytest.param(sql, marks=runs(query), id=query.__name__)
        for query, sql in EQUIVALENT_SQL.items()
    ],
)
def test_query_matches_equivalent_sql(result, database, sql):
    expected = database.sql(sql).to_arrow_table()
    assert expected.num_rows > 0
    assert result.column_names == expected.column_names
    assert _type_names(result) == _type_names(expected)
    assert_same_rows(result, expected)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("query", QUERIES_WITH_JOINS, ids=lambda query: query.__name__)
def test_salted_shuffle_joins_match_equivalent_sql(spark, data_dir, database, query):
    assert_same_rows(query(spark, data_dir), database.sql(EQUIVALENT_SQL[query]))
