"""Tests for string k-means operators and jobs against a brute-force reference implementation."""

import json
from collections import Counter

import pytest

from reelwords.jobs import word_clusters
from reelwords.jobs.word_clusters import Setting
from reelwords.models.word_kmeans import WordKMeans, fit_on_samples
from reelwords.operators.centroids import Centroid, compute_centroids
from reelwords.operators.clusters import (
    assign_clusters,
    collect_centers,
    sample_centers,
)
from reelwords.plans import clustering
from reelwords.plans.spelling import VOCABULARY_SQL
from reelwords.sources.tables import create_local_dataframe
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    read_json_lines,
    get_modification_times,
    collect_rows,
    runs,
    table,
    make_vocabulary_df,
)

ASSIGNED_SCHEMA = (
    "word string, freq bigint, cluster_id bigint, center string, distance double"
)
WORD_FREQUENCIES = {
    "car": 1,
    "cat": 2,
    "cot": 1,
    "dig": 1,
    "dog": 2,
    "hamster": 3,
    "rat": 1,
    "parrot": 2,
}
STANDARD_SETTINGS = [
    *[(3, 3, 20), (5, 3, 20), (10, 3, 20), (20, 3, 20)],
    *[(50, 3, 40), (300, 3, 40), (1000, 2, 40), (2000, 2, 40), (4000, 1, 40)],
]


@pytest.fixture(scope="module")
def frequencies(database):
    return dict(database.sql(VOCABULARY_SQL).fetchall())


@pytest.fixture(scope="module")
def start(database):
    return dict(database.sql("FROM start_centers").fetchall())


@pytest.fixture
def passes(monkeypatch):
    """Record the iteration number of each ``WordKMeans.step`` call, i.e. each actual pass over the words."""
    executed_iterations = []
    original_step = WordKMeans.step

    def recording_step(kmeans, assigned, centers, round_no):
        executed_iterations.append(round_no)
        return original_step(kmeans, assigned, centers, round_no)

    monkeypatch.setattr(WordKMeans, "step", recording_step)
    return executed_iterations


def _cluster_sizes(frequencies, assignments):
    sizes = Counter()
    for word, cluster_id in assignments.items():
        sizes[cluster_id] += frequencies[word]
    return sizes


def _expected_iteration_metrics(frequencies, history):
    for iteration, (centers, assignments, shift) in enumerate(history, start=1):
        sizes = _cluster_sizes(frequencies, assignments)
        total_distance = sum(
            freq * brute_force.distance(word, centers[assignments[word]])
            for word, freq in frequencies.items()
        )
        yield iteration, float(shift), len(sizes), max(sizes.values()), float(
            total_distance / sizes.total()
        )


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (Centroid.MODE, ["cat", "dog", "of", "cag", "aana", "ab"]),
        (Centroid.STRIDE, ["cat", "ddd", "oo", "cto", "abnn", "ab"]),
    ],
)
def test_centroids_match_known_values(spark, kind, expected):
    clusters = [
        {"car": 1, "cat": 2, "cot": 1},
        {"dig": 1, "dog": 2},
        {"of": 2},
        {"cat": 1, "dog": 1},
        {"an": 1, "banana": 1},
        {"ab": 10**17, "c": 1},
    ]
    rows = [
        (*member, cluster_id, "x", 0.0)
        for cluster_id, members in enumerate(clusters)
        for member in members.items()
    ]
    centroids = compute_centroids(
        create_local_dataframe(spark, rows, ASSIGNED_SCHEMA), kind
    )
    assert_same_rows(centroids.select("cluster_id", "centroid"), enumerate(expected))


@runs(clustering.sample_centers)
def test_center_sampling_is_uniform_and_ignores_order_and_frequency(
    spark, result, frequencies
):
    sampled = dict(collect_rows(result))
    assert sorted(sampled) == list(range(300))
    assert len(set(sampled.values()) & frequencies.keys()) == 300
    for sorted_words in (
        sorted(frequencies),
        sorted(sorted(frequencies), key=frequencies.get),
    ):
        assert (
            120
            <= len(set(sorted_words[: len(sorted_words) // 2]) & set(sampled.values()))
            <= 180
        )

    reordered = make_vocabulary_df(
        spark, dict.fromkeys(sorted(frequencies, reverse=True), 1)
    )
    assert collect_centers(sample_centers(reordered, 300)) == sampled
    assert collect_centers(sample_centers(reordered, 300, seed=2)) != sampled


def test_sample_larger_than_population_returns_all_words(spark):
    words = make_vocabulary_df(spark, WORD_FREQUENCIES)
    assert sorted(collect_centers(sample_centers(words, 99)).values()) == sorted(
        WORD_FREQUENCIES
    )
    assert (
        Counter(collect_centers(sample_centers(words, 99, distinct=False)).values())
        == WORD_FREQUENCIES
    )


def test_occurrence_sampling_is_weighted_by_frequency(spark):
    words = make_vocabulary_df(
        spark, {"the": 10**12, **{f"w{n}": 10**9 for n in range(2_000)}}
    )
    sample_counts = Counter(
        collect_centers(sample_centers(words, 600, distinct=False)).values()
    )
    assert sample_counts.total() == 600
    assert sample_counts["the"] == pytest.approx(200, abs=40)


@pytest.mark.parametrize("rows", [[(1, "a"), (1, "b")], [(1, "")], [(None, "a")]])
def test_rejects_invalid_centers(spark, rows):
    with pytest.raises(ValueError):
        collect_centers(table(spark, "start_centers", rows))


def test_assignment_breaks_ties_by_lowest_cluster_id(spark):
    words = table(
        spark, "word_list", [(1, None, "banana"), (2, None, ""), (3, None, None)]
    ).select("word")
    assert collect_rows(assign_clusters(words, {7: "an", -2: "an"})) == [
        ("banana", -2, "an", 1.2)
    ]


@pytest.mark.parametrize(
    "rules",
    [
        pytest.param({}, marks=runs(clustering.word_kmeans), id="mean"),
        pytest.param(
            {"method": "best_padded"},
            marks=runs(clustering.word_kmeans_best_padded),
            id="best padded",
        ),
        pytest.param(
            {"method": "halving", "kind": "stride", "keep_empty": False},
            marks=runs(clustering.word_kmeans_halving_stride),
            id="halving and stride",
        ),
    ],
)
def test_kmeans_matches_brute_force(result, frequencies, start, rules):
    history = brute_force.kmeans(frequencies, start, epsilon=1, **rules)
    centers, assignments, _ = history[-1]
    expected = [
        (word, freq, assignments[word], centers[assignments[word]], len(history))
        for word, freq in frequencies.items()
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("kind", "second_center", "shift"),
    [(Centroid.MODE, "dog", 0), (Centroid.STRIDE, "ddd", 1)],
)
def test_single_iteration_matches_known_values(spark, kind, second_center, shift):
    words = make_vocabulary_df(
        spark, {"car": 1, "cat": 2, "cot": 1, "dig": 1, "dog": 2}
    )
    final_state = WordKMeans(epsilon=1, centroid=kind).fit(words, {0: "cat", 1: "dog"})
    assert (final_state.round_no, final_state.shift, final_state.sizes) == (
        1,
        shift,
        {0: 4, 1: 3},
    )
    assert final_state.next_centers == {0: "cat", 1: second_center}


def test_resumed_run_matches_brute_force_without_repeating_iterations(
    spark, data_dir, frequencies, start, passes
):
    metrics = clustering.word_kmeans_resume(spark, data_dir)
    assert_same_rows(
        metrics,
        _expected_iteration_metrics(
            frequencies, brute_force.kmeans(frequencies, start, epsilon=0)
        ),
    )
    assert passes == list(range(1, len(passes) + 1))


def test_resuming_completed_run_is_noop(spark, tmp_path, passes):
    run_args = (
        make_vocabulary_df(spark, {"cat": 2, "cot": 1}),
        {0: "cat"},
        str(tmp_path),
        WordKMeans(epsilon=0),
    )
    for _ in range(2):
        assert_same_rows(
            word_clusters.cluster_with_checkpoints(*run_args), [(1, 0.0, 1, 3, 1 / 3)]
        )
    assert passes == [1]
    with pytest.raises(ValueError, match="other rules"):
        word_clusters.cluster_with_checkpoints(
            *run_args[:3], WordKMeans(distance="halving")
        )
    with pytest.raises(ValueError, match="other words and centres"):
        word_clusters.cluster_with_checkpoints(
            make_vocabulary_df(spark, {"cat": 1, "cot": 2}), {0: "cot"}, *run_args[2:]
        )


def test_cycling_centers_reach_max_iterations_without_extra_passes(spark, passes):
    words = {"abab": 1, "bab": 1, "ba": 1, "b": 1}
    centers = {0: "ba", 1: "bab"}
    history = brute_force.kmeans(words, centers, epsilon=0)
    final_state = WordKMeans(epsilon=0).fit(make_vocabulary_df(spark, words), centers)
    assert (final_state.round_no, final_state.centers) == (40, history[39][0])
    assert len(passes) < 6


def test_empty_vocabulary_converges_in_one_iteration(spark):
    words = make_vocabulary_df(spark, {})
    kmeans = WordKMeans(epsilon=0)
    final_state = kmeans.fit(words, collect_centers(sample_centers(words, 5)))
    assert (
        final_state.round_no,
        final_state.shift,
        kmeans.members(words, final_state.centers).count(),
    ) == (1, 0, 0)


def test_sweep_matches_brute_force_and_skips_existing_output(spark, tmp_path):
    occurrences = table(
        spark,
        "word_list",
        [(0, None, word) for word in Counter(WORD_FREQUENCIES).elements()],
    )
    configs = [Setting(2, 0), Setting(3, 0.5, 1), Setting(20, 3)]
    word_clusters.run_parameter_sweep(occurrences, str(tmp_path), configs[:1])
    initial_mtimes = get_modification_times(tmp_path)
    rows = collect_rows(
        word_clusters.run_parameter_sweep(occurrences, str(tmp_path), configs)
    )
    assert initial_mtimes.items() < get_modification_times(tmp_path).items()
    with pytest.raises(ValueError, match="other words"):
        word_clusters.run_parameter_sweep(
            occurrences.filter("word != 'rat'"), str(tmp_path), configs
        )
    with pytest.raises(ValueError, match="other draws"):
        word_clusters.run_parameter_sweep(occurrences, str(tmp_path), configs, seed=2)

    for config in configs:
        config_rows = [row for row in rows if row[0] == config.k]
        initial_centers = {
            cluster_id: start_word for _, cluster_id, _, start_word, *_ in config_rows
        }
        assert len(set(initial_centers.values())) == min(
            config.k, len(WORD_FREQUENCIES)
        )
        history = brute_force.kmeans(
            WORD_FREQUENCIES, initial_centers, config.epsilon, config.max_iterations
        )
        centers, assignments, _ = history[-1]
        sizes = _cluster_sizes(WORD_FREQUENCIES, assignments)
        expected = [
            (
                config.k,
                c,
                config.epsilon,
                initial_centers[c],
                len(history),
                centers[c],
                sizes[c],
            )
            for c in initial_centers
        ]
        assert_same_rows(config_rows, expected)
        members = map(json.loads, read_json_lines(tmp_path / config.folder / "members"))
        assert {
            member["word"]: member["cluster_id"] for member in members
        } == assignments


@runs(clustering.kmeans_sweep_job)
def test_default_sweep_assigns_all_occurrences_for_each_config(result, frequencies):
    totals = result.group_by(["k", "epsilon"]).aggregate([("n_occurrences", "sum")])
    assert_same_rows(
        totals,
        [
            (k, epsilon, sum(frequencies.values()))
            for k, epsilon, _ in STANDARD_SETTINGS
        ],
    )
    assert list(word_clusters.DEFAULT_SWEEP_CONFIGS) == [
        Setting(*values) for values in STANDARD_SETTINGS
    ]


@runs(clustering.page_clustering_study_job)
def test_page_clustering_study_matches_brute_force(result, database):
    pages = database.sql("SELECT html FROM article_pages").fetchall()
    words = Counter(
        brute_force.words(
            " ".join(brute_force.parse_html_tree(html).text() for (html,) in pages),
            lower=False,
        )
    )
    for k, epsilon, max_iterations in STANDARD_SETTINGS:
        config_rows = [row[1:] for row in collect_rows(result) if row[0] == k]
        initial_centers = {
            cluster_id: start_word for cluster_id, _, start_word, *_ in config_rows
        }
        assert (
            sorted(initial_centers) == list(range(min(k, words.total())))
            and Counter(initial_centers.values()) <= words
        )
        assert sum(row[-1] for row in config_rows) == words.total()
        if k <= 300:
            history = brute_force.kmeans(
                words,
                initial_centers,
                epsilon,
                max_iterations,
                "halving",
                "stride",
                keep_empty=False,
            )
            centers, sizes = history[-1][0], _cluster_sizes(words, history[-1][1])
            expected = [
                (
                    c,
                    epsilon,
                    initial_centers[c],
                    len(history),
                    centers[c] if sizes[c] else None,
                    sizes[c],
                )
                for c in initial_centers
            ]
            assert_same_rows(config_rows, expected)


@runs(clustering.kmeans_sweep)
def test_sweep_members_cover_vocabulary_for_each_config(result, frequencies):
    for k, epsilon, _ in STANDARD_SETTINGS:
        members = [row[2:] for row in collect_rows(result) if row[:2] == (k, epsilon)]
        assert_same_rows([member[:2] for member in members], frequencies.items())
        _assert_assigned_to_nearest_center(members)


def _assert_assigned_to_nearest_center(rows, method="mean"):
    centers = {cluster_id: center for _, _, cluster_id, center, *_ in rows}
    for word, _, cluster_id, center, *_ in rows:
        assert centers[cluster_id] == center
        assert brute_force.nearest_center(word, centers, method) == cluster_id


@runs(clustering.cluster_page_words_job)
def test_page_words_are_all_clustered(result, database):
    rows = collect_rows(result)
    pages = database.sql("SELECT html FROM article_pages").fetchall()
    texts = (brute_force.parse_html_tree(html).text() for (html,) in pages)
    assert_same_rows(
        [row[:2] for row in rows],
        Counter(brute_force.words(" ".join(texts), lower=False)).items(),
    )
    _assert_assigned_to_nearest_center(rows)


@runs(clustering.word_kmeans_sampled)
def test_sampled_kmeans_assigns_entire_vocabulary(result, frequencies):
    rows = collect_rows(result)
    assert_same_rows([row[:2] for row in rows], frequencies.items())
    _assert_assigned_to_nearest_center(rows, "best_padded")


@runs(clustering.word_kmeans_sampled, "medium_dir")
def test_sampled_kmeans_improves_on_initial_centers(spark, result):
    words = spark.createDataFrame(result.select(["word", "freq"]))
    baseline = assign_clusters(
        words, collect_centers(sample_centers(words, 2_000)), "best_padded"
    ).toArrow()
    initial_cost, final_cost = (
        sum(row["freq"] * row["distance"] for row in rows.to_pylist())
        for rows in (baseline, result)
    )
    assert final_cost < 0.97 * initial_cost


def test_sampled_kmeans_recovers_words_from_misspellings(spark):
    originals = ["potato", "garlic"]
    typos = {
        word[:i] + letter + word[i + 1 :]: 1
        for word in originals
        for i in range(6)
        for letter in "0123456789"
    }
    fitted_centers = fit_on_samples(
        make_vocabulary_df(spark, typos),
        {0: "0otato", 1: "garli9"},
        occurrences_per_center=10,
    )
    assert fitted_centers == dict(enumerate(originals))
