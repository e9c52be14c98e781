"""Jobs that cluster words and write the clusters or iteration checkpoints as text."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from reelwords.concurrency import run_in_parallel
from reelwords.functions.stats import content_digest
from reelwords.models.word_kmeans import Iteration, WordKMeans, materialize_vocabulary
from reelwords.operators.clusters import Centers, collect_centers, sample_centers
from reelwords.operators.pages import explode_html_words
from reelwords.sources.datasets import load_text, save_text
from reelwords.sources.folders import (
    record_or_verify_inputs,
    entries,
    exists,
    write_file_atomically,
    publishing,
    raise_if_exists,
)

CENTERS_SCHEMA = """
    k int, cluster_id bigint, epsilon double, start_word string, rounds int, center string, n_occurrences bigint
"""
MEMBERS_SCHEMA = "word string, freq bigint, cluster_id bigint, center string"
PROGRESS_SCHEMA = (
    "round_no int, shift double, n_clusters bigint, largest bigint, avg_distance double"
)
_STATE_SCHEMA = (
    f"{PROGRESS_SCHEMA}, centers map<string, string>, next_centers map<string, string>"
)


@dataclass(frozen=True)
class Setting:
    """The initial number of clusters and the stopping criteria for one run."""

    k: int
    epsilon: float
    max_iterations: int = 40

    @property
    def folder(self) -> str:
        """The name of this config's output directory in a sweep."""
        return f"k{self.k}-epsilon{self.epsilon:g}-max{self.max_iterations}"


# Default sweep configs: k, epsilon and maximum iterations.
DEFAULT_SWEEP_CONFIGS = (
    Setting(3, 3, 20),
    Setting(5, 3, 20),
    Setting(10, 3, 20),
    Setting(20, 3, 20),
    Setting(50, 3, 40),
    Setting(300, 3, 40),
    Setting(1000, 2, 40),
    Setting(2000, 2, 40),
    Setting(4000, 1, 40),
)


def _save_center_records(
    spark: SparkSession, path: str, records: Iterable[dict]
) -> None:
    """Write cluster center records in the ``save_text`` format without triggering a Spark job."""
    write_file_atomically(
        spark,
        path,
        "".join(json.dumps(record, ensure_ascii=False) + "\n" for record in records),
    )


def _corpus_digest(words: DataFrame) -> str:
    return words.agg(content_digest("word", "freq")).first()[0]


def _cluster_and_publish(
    path: str,
    words: DataFrame,
    initial_centers: Centers,
    config: Setting,
    rules: WordKMeans,
) -> None:
    """Cluster a vocabulary and atomically publish ``<path>/centers`` and ``<path>/members``."""
    kmeans = replace(
        rules, epsilon=config.epsilon, max_iterations=config.max_iterations
    )
    with publishing(words.sparkSession, path) as staging_dir:
        final_iteration = kmeans.fit(
            words,
            initial_centers,
            keep=lambda members: save_text(members, f"{staging_dir}/members"),
        )
        centers = (
            {
                "k": config.k,
                "cluster_id": cluster_id,
                "epsilon": config.epsilon,
                "start_word": start_word,
                "rounds": final_iteration.round_no,
                "center": (
                    final_iteration.centers[cluster_id]
                    if kmeans.keep_empty or cluster_id in final_iteration.sizes
                    else None
                ),
                "n_occurrences": final_iteration.sizes.get(cluster_id, 0),
            }
            for cluster_id, start_word in sorted(initial_centers.items())
        )
        _save_center_records(
            words.sparkSession, f"{staging_dir}/centers/centers.json", centers
        )


def cluster_page_words(
    pages: DataFrame, output: str, config: Setting = Setting(50, 3), seed: int = 1
) -> DataFrame:
    """Cluster all words in the pages by spelling, and return the reloaded cluster assignments.

    ``<output>/centers`` has one line per cluster, with its initial center; ``<output>/members`` has one per word.
    """
    raise_if_exists(pages.sparkSession, output)
    words = materialize_vocabulary(explode_html_words(pages))
    _cluster_and_publish(
        output,
        words,
        collect_centers(sample_centers(words, config.k, seed)),
        config,
        WordKMeans(),
    )
    return load_text(pages.sparkSession, f"{output}/members", MEMBERS_SCHEMA)


def run_parameter_sweep(
    occurrences: DataFrame,
    output: str,
    configs: Sequence[Setting] = DEFAULT_SWEEP_CONFIGS,
    seed: int = 1,
    rules: WordKMeans = WordKMeans(),
    distinct_starts: bool = True,
    parallelism: int = 4,
) -> DataFrame:
    """Cluster one corpus with several configs, and return the centers of every run for comparison.

    ``rules`` configures the algorithm, and each config sets the stopping criteria. Without ``distinct_starts``,
    initial centers are sampled from the occurrences, so they may repeat. A dropped cluster has a null center.

    Each config gets a directory in ``output`` with the same layout as ``cluster_page_words``. Completed configs
    are skipped, and the rest share one vocabulary and one sample of initial centers. Reusing an ``output``
    with different words, rules or sampling parameters raises ``ValueError``.
    """
    spark = occurrences.sparkSession
    words = materialize_vocabulary(occurrences)
    record_or_verify_inputs(
        spark,
        output,
        words=_corpus_digest(words),
        rules=rules.rules,
        draws=[seed, distinct_starts],
    )
    paths = {config: f"{output}/{config.folder}" for config in configs}
    pending = sorted(
        (config for config in paths if not exists(spark, paths[config])),
        key=lambda c: -c.k,
    )
    if pending:
        sampled_centers = collect_centers(
            sample_centers(words, pending[0].k, seed, distinct_starts)
        )

        def run_config(config: Setting) -> None:
            initial_centers = {
                cluster_id: word
                for cluster_id, word in sampled_centers.items()
                if cluster_id < config.k
            }
            _cluster_and_publish(paths[config], words, initial_centers, config, rules)

        run_in_parallel(spark, run_config, pending, parallelism)
    return load_text(
        spark, [f"{path}/centers" for path in paths.values()], CENTERS_SCHEMA
    )


def load_sweep_members(
    spark: SparkSession, output: str, configs: Sequence[Setting] = DEFAULT_SWEEP_CONFIGS
) -> DataFrame:
    """Load the cluster assignments written by ``run_parameter_sweep``, with each config's ``k`` and ``epsilon``."""

    def load_members(config: Setting) -> DataFrame:
        members_df = load_text(
            spark, f"{output}/{config.folder}/members", MEMBERS_SCHEMA
        )
        return members_df.select(
            lit(config.k).alias("k"), lit(float(config.epsilon)).alias("epsilon"), "*"
        )

    return reduce(DataFrame.unionByName, map(load_members, configs))


def _build_progress_record(iteration: Iteration) -> dict:
    return {
        "round_no": iteration.round_no,
        "shift": iteration.shift,
        "n_clusters": len(iteration.sizes),
        "largest": max(iteration.sizes.values(), default=0),
        "avg_distance": iteration.avg_distance,
        "centers": iteration.centers,
        "next_centers": iteration.next_centers,
    }


def _load_latest_checkpoint(spark: SparkSession, checkpoint_dir: str) -> Row | None:
    checkpoint_files = entries(spark, checkpoint_dir)
    return (
        load_text(
            spark, f"{checkpoint_dir}/{checkpoint_files[-1]}", _STATE_SCHEMA
        ).first()
        if checkpoint_files
        else None
    )


def _parse_center_ids(centers: dict[str, str]) -> dict[int, str]:
    return {int(cluster_id): center for cluster_id, center in centers.items()}


def cluster_with_checkpoints(
    words: DataFrame,
    initial_centers: Centers,
    checkpoint_dir: str,
    kmeans: WordKMeans,
    stop_after: int | None = None,
) -> DataFrame:
    """Cluster a ``materialize_vocabulary`` result, resuming from ``checkpoint_dir``, and return progress metrics.

    Each completed iteration is checkpointed with its metrics and centers, and is never recomputed.
    ``stop_after`` limits the iterations in this call, for example to fit a time budget. A resumed run may
    change the stopping criteria; different words, initial centers or rules raise ``ValueError``.
    """
    spark = words.sparkSession
    record_or_verify_inputs(
        spark,
        checkpoint_dir,
        words=_corpus_digest(words),
        rules=kmeans.rules,
        centres=dict(initial_centers),
    )
    checkpoint = _load_latest_checkpoint(spark, checkpoint_dir)
    if checkpoint is None:
        remaining = kmeans.iterate(words, initial_centers)
    elif kmeans.is_last(checkpoint.round_no, checkpoint.shift):
        remaining = iter(())
    else:
        remaining = kmeans.iterate(
            words, _parse_center_ids(checkpoint.next_centers), done=checkpoint.round_no
        )
    for iteration in islice(remaining, stop_after):
        _save_center_records(
            spark,
            f"{checkpoint_dir}/iteration-{iteration.round_no:06d}.json",
            [_build_progress_record(iteration)],
        )
    return load_text(spark, checkpoint_dir, PROGRESS_SCHEMA)


def load_latest_centers(spark: SparkSession, checkpoint_dir: str) -> dict[int, str]:
    """Load the centers that words were assigned to in the latest ``cluster_with_checkpoints`` checkpoint."""
    checkpoint = _load_latest_checkpoint(spark, checkpoint_dir)
    if checkpoint is None:
        raise ValueError(f"{checkpoint_dir} holds no finished iteration")
    return _parse_center_ids(checkpoint.centers)
