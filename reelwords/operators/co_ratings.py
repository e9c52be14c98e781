"""Co-rating counts and correlations for pairs of movies rated by the same users.

A self-join of the ratings would produce a row for every pair of movies of every user. This module instead
multiplies the sparse user-by-movie matrix by itself in blocks: user histories are shuffled as packed
lists, products are aggregated within tasks, and pairs that cannot qualify are pruned there. The cost is
still quadratic in the history length of regular users, but the load is balanced and the result is exact:

* Movies with too few users to appear in any pair are filtered out first.
* Each pair is keyed by its less popular movie, the *owner*, so hot movies own very few pairs. Owners are
  hash-partitioned across tasks, and those that are still popular are salted by user across several tasks.
* There are few pairs among the most popular movies, so those are partitioned by user instead.
* Movies are encoded by popularity rank, so an owner's partners form a prefix of a sorted history. That prefix
  is compressed and sent once to each task that needs it, where all of the task's owners share it.
* The number of tasks is chosen to bound the history data per task, and each task computes products in blocks.
* Heavy users, who would each account for a large share of the work, are excluded from the multiplication. Their
  scores are joined in afterwards, only for pairs that have enough other users to still reach the threshold.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from reelwords.functions.packing import (
    compress_array,
    compress_deltas,
    decompress_array,
    decompress_deltas,
)
from reelwords.scaling import (
    repartition_by_row_count,
    hint_shuffle_hash,
    lookup_join,
    add_global_row_number,
    get_shuffle_partitions,
)
from reelwords.sources.folders import materialize

_MAX_TOP_MOVIES = 1_000
# Target number of products per task. This also roughly bounds the history entries that a task holds.
_TASK_WORK = 32_000_000
_PACKED_HISTORY_SCHEMA = """
    task int, size bigint, ranks binary, codes binary, scores array<double>, places binary, n_partners binary
"""
# x is the owner's score and y is the partner's; xx, yy and xy are sums of products of deviations from the means.
_MOMENTS = ("mean_x", "mean_y", "xx", "yy", "xy")
_PARTIAL_SCHEMA = "owner bigint, partner bigint, n bigint, " + ", ".join(
    f"{name} double" for name in _MOMENTS
)


def _compute_moments(n: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute ``_MOMENTS`` for consecutive runs of scores whose lengths are given by ``n``.

    Scores are shifted by the first value of their run, so that a constant run has a variance of exactly 0.
    """
    starts = np.cumsum(n) - n
    dx = x - x[starts].repeat(n)
    dy = y - y[starts].repeat(n)
    sx, sy, sxx, syy, sxy = np.add.reduceat(
        [dx, dy, dx * dx, dy * dy, dx * dy], starts, axis=1
    )
    return np.stack(
        [
            x[starts] + sx / n,
            y[starts] + sy / n,
            sxx - sx * sx / n,
            syy - sy * sy / n,
            sxy - sx * sy / n,
        ]
    )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + (starts - np.cumsum(lengths) + lengths).repeat(
        lengths
    )


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows. The input must not be empty."""
    return np.flatnonzero(
        np.append(
            True, np.any([column[1:] != column[:-1] for column in columns], axis=0)
        )
    )


def _pack_histories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack complete user histories into one record per task, truncating each after the last entry that the task owns.

    An entry is a movie rank and a dictionary-encoded score. ``places`` holds the offsets of the owner entries,
    each of which directly follows its partners.
    """
    if not (buffered := list(batches)):
        return
    entries = (
        pa.Table.from_batches(buffered)
        .combine_chunks()
        .sort_by([("user_id", "ascending"), ("rank", "ascending")])
    )
    users, ranks, scores, tasks = (
        entries[name].to_numpy() for name in ("user_id", "rank", "score", "task")
    )
    user_starts = _find_run_starts(users)
    n_partners = np.arange(len(users)) - user_starts.repeat(
        np.diff(user_starts, append=len(users))
    )
    task_order = np.argsort(tasks, kind="stable")
    for owner_idx in np.split(task_order, _find_run_starts(tasks[task_order])[1:]):
        if not len(owner_idx := owner_idx[n_partners[owner_idx] > 0]):
            continue
        last_owner_idx = owner_idx[
            np.append(_find_run_starts(users[owner_idx])[1:], len(owner_idx)) - 1
        ]
        prefix_idx = _concat_ranges(
            last_owner_idx - n_partners[last_owner_idx], n_partners[last_owner_idx] + 1
        )
        encoded = pa.array(scores[prefix_idx]).dictionary_encode()
        yield pa.record_batch(
            {
                "task": tasks[owner_idx[:1]],
                "size": [len(prefix_idx)],
                "ranks": [compress_deltas(ranks[prefix_idx])],
                "codes": [
                    compress_array(
                        encoded.indices.to_numpy().astype(
                            np.min_scalar_type(len(encoded.dictionary))
                        )
                    )
                ],
                "scores": pa.ListArray.from_arrays(
                    [0, len(encoded.dictionary)], encoded.dictionary
                ),
                "places": [
                    compress_deltas(
                        np.searchsorted(prefix_idx, owner_idx).astype(np.int32)
                    )
                ],
                "n_partners": [compress_array(n_partners[owner_idx].astype(np.int32))],
            }
        )


class _TaskHistories:
    """The unpacked history entries of one task, with the owner offsets sorted by movie."""

    def __init__(self, packed: pa.Table) -> None:
        self.scores = np.unique(packed["scores"].combine_chunks().flatten())
        starts = np.append(0, np.cumsum(packed["size"].to_numpy()))
        self.ranks = np.empty(starts[-1], np.int32)
        self.codes = np.empty(starts[-1], np.min_scalar_type(len(self.scores)))
        columns = packed.select(["ranks", "codes", "scores"]).columns
        for start, stop, ranks, codes, scores in zip(starts, starts[1:], *columns):
            code_map = np.searchsorted(self.scores, scores.values).astype(
                self.codes.dtype
            )
            self.ranks[start:stop] = decompress_deltas(ranks, np.int32)
            self.codes[start:stop] = code_map.take(
                decompress_array(codes, np.min_scalar_type(len(code_map)))
            )
        offsets = np.concatenate(
            [
                start + decompress_deltas(blob, np.int32)
                for start, blob in zip(starts, packed["places"])
            ]
        )
        order = np.argsort(self.ranks[offsets])
        self.places = offsets[order]
        self.n_partners = np.concatenate(
            [decompress_array(blob, np.int32) for blob in packed["n_partners"]]
        )[order]

    def blocks(self, block_work: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Split ``places`` and ``n_partners`` at movie boundaries into blocks of about ``block_work`` products."""
        movie_starts = _find_run_starts(self.ranks[self.places])
        boundaries = movie_starts[
            _find_run_starts(
                (np.cumsum(self.n_partners) - self.n_partners)[movie_starts]
                // block_work
            )[1:]
        ]
        return zip(
            np.split(self.places, boundaries), np.split(self.n_partners, boundaries)
        )


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch], min_users: int, n_salted: int, block_work: int
) -> Iterator[pa.RecordBatch]:
    """Compute partial moments between each owner in a task and the more popular movies that its users also scored."""
    if not (buffered := list(batches)):
        return
    histories = _TaskHistories(pa.Table.from_batches(buffered))
    buffered.clear()
    for offsets, n_partners in histories.blocks(block_work):
        owner_idx, partner_idx = offsets.repeat(n_partners), _concat_ranges(
            offsets - n_partners, n_partners
        )
        # Products are already ordered by owner, so sorting by partner and then position makes each pair contiguous.
        sort_keys = np.sort(
            histories.ranks[partner_idx].astype(np.int64) << 32
            | np.arange(len(partner_idx))
        )
        partner, order = sort_keys >> 32, sort_keys & 0xFFFFFFFF
        owner = histories.ranks[offsets].repeat(n_partners)[order]
        pair_starts = _find_run_starts(partner, owner)
        n = np.diff(pair_starts, append=len(order))
        # A task sees only some of a salted owner's users, so it cannot prune that owner's pairs.
        mask = (owner[pair_starts] <= n_salted) | (n >= min_users)
        if mask.any():
            pair_starts, order = pair_starts[mask], order[mask.repeat(n)]
            x, y = (
                histories.scores.take(histories.codes[idx[order]])
                for idx in (owner_idx, partner_idx)
            )
            columns = [
                owner[pair_starts].astype(np.int64),
                partner[pair_starts],
                n[mask],
                *_compute_moments(n[mask], x, y),
            ]
            yield pa.record_batch(columns, names=["owner", "partner", "n", *_MOMENTS])


def _build_packed_histories(
    ranked_scores: DataFrame, n_scores: int, n_tasks: int, split_above: int
) -> DataFrame:
    """Build packed histories, one partition per task, from scores joined with their movie's ``rank`` and ``audience``."""
    top_movie_threshold = max(split_above, n_scores // _MAX_TOP_MOVIES)
    owner_hash = xxhash64(
        "rank", expr(f"pmod(xxhash64(user_id), ceil(audience / {split_above:d}))")
    )
    partition_hash = when(
        col("audience") > top_movie_threshold, xxhash64("user_id")
    ).otherwise(owner_hash)
    task = pmod(partition_hash, lit(n_tasks)).cast("int").alias("task")
    entries = ranked_scores.select(
        "user_id", col("rank").cast("int"), col("score").cast("double"), task
    )
    packed = repartition_by_row_count(entries, n_scores, "user_id").mapInArrow(
        _pack_histories, _PACKED_HISTORY_SCHEMA
    )
    return packed.repartitionById(n_tasks, "task")


def _add_users_to_partials(partials: DataFrame, scores: DataFrame) -> DataFrame:
    """Append a partial for each of the few users in ``scores`` to every existing pair where they scored both movies."""
    partials = materialize(partials)
    matched = partials.select("owner", "partner").distinct()
    for movie_col, score_col in (("owner", "mean_x"), ("partner", "mean_y")):
        lookup = scores.withColumnsRenamed({"rank": movie_col, "score": score_col})
        matched = lookup_join(
            matched,
            lookup,
            movie_col,
            skew_of=partials,
            also_on=["user_id"] if movie_col == "partner" else [],
        )
    single_user_moments = {"n": lit(1), "xx": lit(0.0), "yy": lit(0.0), "xy": lit(0.0)}
    return partials.unionByName(
        matched.withColumns(single_user_moments).select(partials.columns)
    )


def _merge_partial_moments(partials: DataFrame) -> DataFrame:
    """Merge each pair's partial moments into a correlation by adding the within-group and between-group terms."""
    pair_window = Window.partitionBy("owner", "partner")
    shifted = partials.withColumns(
        {
            axis: col(f"mean_{axis}") - F.min(f"mean_{axis}").over(pair_window)
            for axis in "xy"
        }
    )

    def merge_comoment(a: str, b: str) -> Column:
        return expr(
            f"sum({a}{b}) + (sum(n * {a} * {b}) - sum(n * {a}) * sum(n * {b}) / sum(n))"
        )

    r = try_divide(
        merge_comoment("x", "y"),
        sqrt(merge_comoment("x", "x") * merge_comoment("y", "y")),
    )
    return shifted.groupBy("owner", "partner").agg(
        F.sum("n").alias("n_users"), r.alias("r")
    )


def find_co_rated_pairs(
    scores: DataFrame,
    min_users: int = 10,
    block_work: int = 250_000,
    split_above: int = 10_000,
) -> DataFrame:
    """Find the pairs ``movie_a < movie_b`` where at least ``min_users`` users scored both movies.

    ``scores`` has one ``user_id, movie_id, score`` row per user and movie. It is read several times, so it
    should be materialized. ``n_users`` counts the shared users and ``r`` is the Pearson correlation of their scores.
    Each task computes about ``block_work`` products at a time. Movies with more than ``split_above`` users are
    salted across tasks, and only users with more than ``split_above`` scores can be excluded from the
    multiplication as heavy users. Neither setting changes the result.
    """
    movie_counts = materialize(
        scores.groupBy("movie_id").agg(count("*").alias("audience"))
    )
    user_counts = materialize(
        scores.groupBy("user_id").agg(count("*").alias("history"))
    )

    user_work = F.pow("history", 2) / 2
    total_work, max_history, n_scores = (
        user_counts.agg(F.sum(user_work), F.max("history"), F.sum("history"))
        .fillna(0)
        .first()
    )
    heavy_users = {}
    if max_history > split_above:
        # Fewer than min_users users can exceed this share, so every qualifying pair keeps at least one regular user.
        exceeds_threshold = (col("history") > split_above) & (
            user_work * min_users > total_work
        )
        heavy_users = dict(
            user_counts.filter(exceeds_threshold)
            .select("user_id", user_work)
            .take(min_users - 1)
        )
    is_heavy_user = col("user_id").isin(*heavy_users)

    eligible_movies = movie_counts.filter(
        (col("audience") >= min_users) & isnotnull("movie_id")
    )
    movie_ranks = materialize(
        add_global_row_number(
            eligible_movies, [desc("audience"), desc("movie_id")], "rank"
        )
    )
    n_salted = movie_ranks.filter(col("audience") > split_above).count()
    min_regular_users = min_users - len(heavy_users)
    n_tasks = max(
        get_shuffle_partitions(scores.sparkSession),
        math.ceil((total_work - sum(heavy_users.values())) / _TASK_WORK),
    )
    regular_scores = lookup_join(
        scores.filter(~is_heavy_user & isnotnull("user_id")),
        hint_shuffle_hash(movie_ranks),
        "movie_id",
    )
    partials = _build_packed_histories(
        regular_scores, n_scores, n_tasks, split_above
    ).mapInArrow(
        lambda batches: _compute_partial_moments(
            batches, min_regular_users, n_salted, block_work
        ),
        _PARTIAL_SCHEMA,
    )
    if heavy_users:
        heavy_user_scores = (
            scores.filter(is_heavy_user)
            .join(movie_ranks, "movie_id")
            .select("user_id", "rank", "score")
        )
        partials = _add_users_to_partials(partials, materialize(heavy_user_scores))
    pairs = _merge_partial_moments(partials).filter(col("n_users") >= min_users)
    for side in ("owner", "partner"):
        pairs = pairs.join(
            hint_shuffle_hash(
                movie_ranks.select("rank", "movie_id").toDF(side, f"{side}_id")
            ),
            side,
        )
    id_cols = ("owner_id", "partner_id")
    return pairs.select(
        least(*id_cols).alias("movie_a"),
        greatest(*id_cols).alias("movie_b"),
        "n_users",
        "r",
    )


def compute_movie_similarity(ratings: DataFrame, min_users: int = 10) -> DataFrame:
    """Correlate the ratings of each movie pair over its shared users, first averaging ratings per user and movie."""
    scores = (
        ratings.filter(isnotnull("rating"))
        .groupBy("user_id", "movie_id")
        .agg(avg("rating").alias("score"))
    )
    return find_co_rated_pairs(materialize(scores), min_users)
