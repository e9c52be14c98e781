"""K-means over strings: assign each word to its nearest centre, then update each centre to its cluster's centroid.

Each iteration is one distributed pass over the vocabulary that collects only the new centres to the driver.
"""

import logging
import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from reelwords.functions.distance import Distance, word_distance
from reelwords.functions.stats import deterministic_uniform
from reelwords.operators.centroids import (
    Centroid,
    merge_letter_counts,
    centroids_from_counts,
    compute_centroids,
    letter_counts,
)
from reelwords.operators.clusters import Centers, assign_clusters
from reelwords.operators.words import vocabulary
from reelwords.scaling import cached, ensure_parallelism, assign_range_segments
from reelwords.sources.folders import checkpoint

logger = logging.getLogger(__name__)

_MEMBER_COLUMNS = ("word", "freq", "cluster_id", "center")


@dataclass(frozen=True)
class Iteration:
    """The result of one iteration: the input ``centers``, their fit metrics and the updated centres.

    ``sizes`` maps each non-empty cluster to its occurrence count.
    """

    round_no: int
    shift: float
    sizes: Mapping[int, int]
    avg_distance: float | None
    centers: Centers
    next_centers: Centers


def materialize_vocabulary(occurrences: DataFrame) -> DataFrame:
    """Build the vocabulary from the ``word`` column and checkpoint it for reuse across iterations."""
    return checkpoint(ensure_parallelism(vocabulary(occurrences)))


@dataclass(frozen=True)
class WordKMeans:
    """K-means estimator for words.

    Training stops once the mean centre shift is at most ``epsilon``. A centroid update is not guaranteed to
    reduce a sliding distance, so the run may never converge and is capped at ``max_iterations``. An empty
    cluster keeps its centre, or is dropped permanently if ``keep_empty`` is false.
    """

    epsilon: float = 1
    max_iterations: int = 40
    distance: Distance | str = Distance.MEAN
    centroid: Centroid | str = Centroid.MODE
    keep_empty: bool = True

    def is_last(self, round_no: int, shift: float) -> bool:
        """Return whether the run has converged or reached ``max_iterations``."""
        converged = shift <= self.epsilon or math.isclose(
            shift, self.epsilon, rel_tol=1e-12
        )
        return converged or round_no >= self.max_iterations

    @cached_property
    def _move(self) -> Column:
        return word_distance("center", "centroid", self.distance)

    @property
    def rules(self) -> str:
        """A summary of the clustering parameters, excluding the stopping criteria."""
        return f"{Distance(self.distance).value}, {Centroid(self.centroid).value}, keep_empty={self.keep_empty}"

    def step(
        self, assignments: DataFrame, centers: Centers, round_no: int
    ) -> Iteration:
        """Compute the updated centres and fit metrics from the ``assignments`` of words to ``centers``."""
        centroids = compute_centroids(assignments, self.centroid)
        clusters = centroids.withColumn("move", self._move).collect()
        sizes = {cluster.cluster_id: cluster.n_occurrences for cluster in clusters}
        distance_sum = math.fsum(cluster.distance_sum for cluster in clusters)
        updated_centers = {cluster.cluster_id: cluster.centroid for cluster in clusters}
        return Iteration(
            round_no=round_no,
            shift=math.fsum(cluster.move for cluster in clusters)
            / max(len(centers), 1),
            sizes=sizes,
            avg_distance=distance_sum / sum(sizes.values()) if sizes else None,
            centers=centers,
            next_centers=(
                {**centers, **updated_centers} if self.keep_empty else updated_centers
            ),
        )

    def iterate(
        self,
        words: DataFrame,
        centers: Centers,
        done: int = 0,
        keep: Callable[[DataFrame], None] | None = None,
    ) -> Iterator[Iteration]:
        """Yield one or more iterations until training stops. ``done`` is the number completed by a previous run.

        Centres that do not converge eventually cycle. Once a previous state recurs, later iterations are
        replayed from the history without another pass over the data.

        The ``keep`` callback receives the final iteration's ``members`` while they are still cached, so it
        can write them without recomputing distances.
        """
        is_stride = self.centroid == Centroid.STRIDE
        words = assign_range_segments(words, ["word"]) if is_stride else words
        history: list[Iteration] = []
        for round_no in count(done + 1):
            memoized = next(
                (previous for previous in history if previous.centers == centers), None
            )
            assignments = assign_clusters(words, centers, self.distance)
            with cached(assignments) if keep or is_stride else nullcontext():
                iteration = (
                    replace(memoized, round_no=round_no)
                    if memoized
                    else self.step(assignments, centers, round_no)
                )
                is_last = self.is_last(round_no, iteration.shift)
                if is_last and keep:
                    keep(assignments.select(*_MEMBER_COLUMNS))
            logger.info(
                "iteration %d moved %d centres by %.4f on average",
                round_no,
                len(centers),
                iteration.shift,
            )
            yield iteration
            if is_last:
                return
            history.append(iteration)
            centers = iteration.next_centers

    def fit(
        self,
        words: DataFrame,
        centers: Centers,
        keep: Callable[[DataFrame], None] | None = None,
    ) -> Iteration:
        """Train from ``centers`` on ``materialize_vocabulary`` output and return the last iteration; see ``iterate``."""
        *_, last = self.iterate(words, centers, keep=keep)
        return last

    def members(self, words: DataFrame, centers: Centers) -> DataFrame:
        """Return each ``word`` and ``freq`` with its assigned ``cluster_id`` and ``center``."""
        return assign_clusters(words, centers, self.distance).select(*_MEMBER_COLUMNS)


def update_centers(centers: Centers, counts: DataFrame) -> dict[int, str]:
    """Return ``centers`` with each cluster that has ``letter_counts`` updated to its mode centroid."""
    return {
        **centers,
        **dict(
            centroids_from_counts(counts).select("cluster_id", "centroid").collect()
        ),
    }


def fit_on_samples(
    words: DataFrame,
    centers: Centers,
    n_samples: int = 4,
    occurrences_per_center: int = 20,
    distance: Distance = Distance.BEST_PADDED,
    seed: int = 1,
) -> dict[int, str]:
    """Fit a large number of centres with mini-batch k-means on ``materialize_vocabulary`` output.

    Each sample is assigned to the current centres, which are then updated to the centroids of all samples so
    far (Sculley, "Web-scale k-means clustering", 2010). The number of distance computations therefore depends
    only on the number of centres. Words are sampled in proportion to frequency and reweighted to compensate.

    The mean distance is a poor choice here. With thousands of centres, some are a single letter, which is within
    distance 1 of every word, and no centroid improves on that.
    """
    n_occurrences = words.agg(F.sum("freq")).first()[0] or 0
    sampling_threshold = max(
        1, n_occurrences // max(1, occurrences_per_center * len(centers))
    )
    weight = greatest("freq", lit(sampling_threshold))
    counts = None
    for sample_no in range(n_samples):
        random_value = deterministic_uniform(seed, lit(sample_no), "word")
        sample = words.filter(
            random_value * sampling_threshold <= col("freq")
        ).withColumn("freq", weight)
        sample_counts = letter_counts(assign_clusters(sample, centers, distance))
        counts = checkpoint(
            sample_counts
            if counts is None
            else merge_letter_counts(counts, sample_counts)
        )
        centers = update_centers(centers, counts)
    return dict(centers)
