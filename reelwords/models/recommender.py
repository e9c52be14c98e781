"""Personalised top-k movie recommendations from a latent class mixture model.

Each cluster ("taste") is a distribution over all movies, and each user's history is drawn from one cluster. The
clusters are fitted by tempered expectation-maximisation (Hofmann and Puzicha, "Latent class models for collaborative
filtering", 1999), and each user is recommended the top-ranked unseen movies of their cluster. An EM pass is linear
in the number of ratings: no movie pairs are generated, and no user is scored against all movies.

Users are hash-partitioned into *blocks* and movies into *slabs*, and the ratings are packed once into a *tile* per
block and slab. In each pass, a block receives one vector for each movie its users have rated and emits one in
return. Per-user state stays local to the block's task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnull,
    lit,
    log,
    nullif,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from reelwords.functions.packing import compress_deltas, decompress_deltas
from reelwords.scaling import (
    repartition_by_row_count,
    lookup_join,
    add_global_row_number,
)
from reelwords.sources.folders import LARGE_ROW_WRITE_OPTIONS, ScratchSpace, materialize

# Pseudo-count of viewers added to every movie, equally for all clusters, so that few viewers are weak evidence.
_SHRINKAGE = 20
# Down-weights each history's log-likelihood, which keeps users from converging on a cluster too early.
_TEMPERING = 0.5
# Each additional block needs another copy of the movie vectors, so blocks are as large as a task can safely hold.
_MIN_BLOCKS = 4
_BLOCK_USERS = 2_000_000
_RATINGS_PER_BLOCK = 48_000_000
_SLAB_MOVIES = 8_192
_RATINGS_PER_TILE = 250_000
_LISTED_USERS = 20_000
# Represents a null id in arrays. Like a null join key, it matches nothing.
_SENTINEL_ID = -(2**63)


def _hash_bucket(col_name: str, n_buckets: int) -> Column:
    return pmod(xxhash64(col_name), lit(n_buckets)).cast("int")


def _pack_tile(rows: pa.Table) -> pa.Table:
    users = rows["user_id"].to_numpy()
    movies = rows["movie_id"].to_numpy()
    movie_ids, viewer_counts = np.unique(movies, return_counts=True)
    return pa.table(
        {
            "block": rows["block"][:1],
            "slab": rows["slab"][:1],
            "movies": [compress_deltas(movie_ids)],
            "audiences": [viewer_counts.astype(float).tobytes()],
            "users": [compress_deltas(users[np.lexsort((users, movies))])],
        }
    )


def _pack_block_users(rows: pa.Table) -> pa.Table:
    return pa.table(
        {
            "block": rows["block"][:1],
            "roster": [compress_deltas(np.sort(rows["user_id"].to_numpy()))],
        }
    )


@dataclass(frozen=True)
class _Tiles:
    """The user-movie interaction matrix, partitioned into tiles.

    ``rows`` holds each tile's ``movies``, their viewer counts (``audiences``) and their ``users``. ``rosters``
    holds each block's sorted user ids. ``longest`` is an upper bound on the number of movies rated by any user.
    """

    rows: DataFrame
    rosters: DataFrame
    n_blocks: int
    n_slabs: int
    longest: int

    @classmethod
    def store(cls, ratings: DataFrame, scratch: ScratchSpace) -> "_Tiles":
        id_cols = (
            coalesce(col(name).cast("bigint"), lit(_SENTINEL_ID)).alias(name)
            for name in ("user_id", "movie_id")
        )
        interactions = ratings.select(*id_cols)
        users = scratch.store(interactions.groupBy("user_id").count())
        n_users, n_ratings, max_user_ratings = (
            users.agg(count("*"), F.sum("count"), F.max("count")).fillna(0).first()
        )
        n_movies = interactions.agg(approx_count_distinct("movie_id")).first()[0]
        n_blocks = max(
            _MIN_BLOCKS,
            math.ceil(n_users / _BLOCK_USERS),
            math.ceil(n_ratings / _RATINGS_PER_BLOCK),
        )
        n_slabs = max(
            _MIN_BLOCKS,
            math.ceil(
                max(n_movies / _SLAB_MOVIES, n_ratings / n_blocks / _RATINGS_PER_TILE)
            ),
        )
        bucketed = interactions.withColumns(
            {
                "block": _hash_bucket("user_id", n_blocks),
                "slab": _hash_bucket("movie_id", n_slabs),
            }
        )
        tile_groups = (
            repartition_by_row_count(bucketed, n_ratings, "block", "slab")
            .distinct()
            .groupBy("block", "slab")
        )
        tiles = tile_groups.applyInArrow(
            _pack_tile,
            "block int, slab int, movies binary, audiences binary, users binary",
        )
        block_groups = users.select(
            "user_id", _hash_bucket("user_id", n_blocks).alias("block")
        ).groupBy("block")
        block_users = block_groups.applyInArrow(
            _pack_block_users, "block int, roster binary"
        )
        return cls(
            scratch.store(tiles, LARGE_ROW_WRITE_OPTIONS),
            scratch.store(block_users, LARGE_ROW_WRITE_OPTIONS),
            n_blocks,
            n_slabs,
            max_user_ratings,
        )

    def with_lifts(
        self, lifts: DataFrame, cluster_cols: list[str], *extra_dfs: DataFrame
    ) -> DataFrame:
        """Build one partition per block: its user ids, each tile followed by its ``lifts``, and any extra rows."""

        def lookup_lifts(tiles: pa.Table, movies: pa.Table) -> pa.Table:
            movies = movies.sort_by("movie_id")
            ids = np.append(movies["movie_id"].to_numpy(), _SENTINEL_ID)
            # The first row counts the movies, and the last column is zero padding for movies missing from the model.
            vectors = np.pad(
                [
                    np.ones(len(movies)),
                    *(movies[name].to_numpy() for name in cluster_cols),
                ],
                ((0, 0), (0, 1)),
            )
            tile_vectors = []
            for lookup_ids in (
                decompress_deltas(blob, np.int64) for blob in tiles["movies"]
            ):
                idx = np.searchsorted(ids[:-1], lookup_ids)
                tile_vectors.append(
                    vectors.take(
                        np.where(
                            (ids[idx] == lookup_ids) & (lookup_ids != _SENTINEL_ID),
                            idx,
                            -1,
                        ),
                        axis=1,
                    )
                )
            packed = pa.array(
                [vectors.tobytes() for vectors in tile_vectors], pa.binary()
            )
            return tiles.select(["block", "slab"]).append_column("lifts", packed)

        lifts_by_slab = lifts.select(
            _hash_bucket("movie_id", self.n_slabs).alias("slab"),
            "movie_id",
            *cluster_cols,
        ).groupBy("slab")
        tiles_by_slab = self.rows.select("block", "slab", "movies").groupBy("slab")
        rows = tiles_by_slab.cogroup(lifts_by_slab).applyInArrow(
            lookup_lifts, "block int, slab int, lifts binary"
        )
        for df in (self.rosters, self.rows, *extra_dfs):
            rows = rows.unionByName(df, allowMissingColumns=True)
        return rows.repartitionById(self.n_blocks, "block").sortWithinPartitions(
            "slab", isnull("users")
        )


class _UserBlock:
    """In-memory state for the users in one partition of ``_Tiles.with_lifts``.

    ``fits`` has one column per user: their movie count, followed by the log-likelihood ratio of their history under
    each cluster versus overall. ``tiles`` maps each slab to its movie ids, their viewer counts, and those viewers'
    column indices in ``fits``.
    """

    def __init__(self, batches: Iterator[pa.RecordBatch], n_tastes: int) -> None:
        self.roster = np.empty(0, np.int64)
        self.fits = np.empty((1 + n_tastes, 0))
        self.tiles = {}
        self.charted = {}
        for row in (
            dict(zip(batch.schema.names, values))
            for batch in batches
            for values in zip(*batch.columns)
        ):
            slab = row["slab"].as_py()
            if row["roster"].is_valid:
                self.roster = decompress_deltas(row["roster"], np.int64)
                self.fits = np.zeros((1 + n_tastes, len(self.roster)))
            elif row["users"].is_valid:
                user_idx = np.searchsorted(
                    self.roster, decompress_deltas(row["users"], np.int64)
                ).astype(np.int32)
                viewer_counts = np.frombuffer(row["audiences"].as_py()).astype(np.int32)
                self.tiles[slab] = (
                    decompress_deltas(row["movies"], np.int64),
                    viewer_counts,
                    user_idx,
                )
            elif row["lifts"].is_valid:
                _, viewer_counts, user_idx = self.tiles[slab]
                user_idx = user_idx.astype(np.intp)
                for user_totals, lifts in zip(
                    self.fits,
                    np.frombuffer(row["lifts"].as_py()).reshape(1 + n_tastes, -1),
                ):
                    np.add.at(user_totals, user_idx, lifts.repeat(viewer_counts))
            else:
                self.charted[slab] = [
                    np.array(field) for field in row["charted"].values.flatten()
                ]


def _count_viewers(block: _UserBlock) -> Iterator[pa.RecordBatch]:
    """Yield each tile's per-movie viewer counts and the sums of those viewers' cluster membership probabilities."""
    is_active = block.fits[0]
    posteriors = block.fits[1:]
    is_active[:] = (is_active > 0) & (block.roster != _SENTINEL_ID)
    posteriors -= posteriors.max(axis=0)
    posteriors *= _TEMPERING
    np.exp(posteriors, out=posteriors)
    posteriors /= posteriors.sum(axis=0)
    posteriors *= is_active
    for slab, (movies, viewer_counts, user_idx) in block.tiles.items():
        starts, user_idx = np.cumsum(viewer_counts) - viewer_counts, user_idx.astype(
            np.intp
        )
        sums = np.array(
            [np.add.reduceat(weights.take(user_idx), starts) for weights in block.fits]
        )
        yield pa.record_batch(
            {
                "slab": [slab],
                "movies": [compress_deltas(movies)],
                "sums": [sums.tobytes()],
            }
        )


def _merge_movie_sums(partial_sums: DataFrame, names: list[str]) -> DataFrame:
    """Merge the per-block partial ``sums`` into one row per movie, with columns ``names``."""

    def merge_slab(tiles: pa.Table) -> pa.Table:
        # A fixed summation order gives movies with the same viewers identical floating-point sums.
        tiles = tiles.sort_by("block")
        movies_per_tile = [
            decompress_deltas(blob, np.int64) for blob in tiles["movies"]
        ]
        ids = np.unique(np.concatenate(movies_per_tile))
        totals = np.zeros((len(names), len(ids)))
        for movies, sums in zip(movies_per_tile, tiles["sums"]):
            totals[:, np.searchsorted(ids, movies)] += np.frombuffer(
                sums.as_py()
            ).reshape(len(names), -1)
        return pa.table([ids, *totals], names=["movie_id", *names])

    schema = ", ".join(["movie_id bigint", *(f"{name} double" for name in names)])
    return (
        partial_sums.select("block", "slab", "movies", "sums")
        .groupBy("slab")
        .applyInArrow(merge_slab, schema)
    )


def _compute_log_lifts(viewers: DataFrame, cluster_cols: list[str]) -> DataFrame:
    """Compute each movie's log lift per cluster: the smoothed log ratio of its in-cluster to overall view share."""
    n_views, *totals = viewers.agg(*map(F.sum, ["audience", *cluster_cols])).first()
    scales = (n_views / total if total else 0.0 for total in totals)
    lift_exprs = (
        f"ln(({name} * {scale!r}d + {_SHRINKAGE}) / (audience + {_SHRINKAGE})) AS {name}"
        for name, scale in zip(cluster_cols, scales)
    )
    return viewers.selectExpr("movie_id", "audience", *lift_exprs)


def _fit_user_clusters(
    tiles: _Tiles, cluster_cols: list[str], passes: int, scratch: ScratchSpace
) -> DataFrame:
    """Run EM and return the log lifts of all movies (see ``_compute_log_lifts``).

    Clusters are initialised by assigning movies round-robin in order of popularity.
    """
    viewer_counts = scratch.store(
        _merge_movie_sums(
            tiles.rows.withColumnRenamed("audiences", "sums"), ["audience"]
        )
    )
    init_exprs = (
        f"double(place % {len(cluster_cols)} = {i}) AS {name}"
        for i, name in enumerate(cluster_cols)
    )
    popularity_ranking = add_global_row_number(
        viewer_counts, [desc("audience"), "movie_id"], "place"
    )
    lifts = viewers = scratch.store(
        popularity_ranking.selectExpr("movie_id", "audience", *init_exprs)
    )
    for _ in range(passes):
        partial_sums = tiles.with_lifts(lifts, cluster_cols).mapInArrow(
            lambda batches: _count_viewers(_UserBlock(batches, len(cluster_cols))),
            "slab bigint, movies binary, sums binary",
        )
        movie_sums = _merge_movie_sums(
            partial_sums.withColumn("block", spark_partition_id()),
            ["audience", *cluster_cols],
        )
        previous_viewers = viewers
        viewers = scratch.store(movie_sums.filter(col("audience") > 0))
        scratch.release(previous_viewers)
        lifts = _compute_log_lifts(viewers, cluster_cols)
    return lifts


def _find_unseen_positions(
    block: _UserBlock, n_movies: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the positions of each user's top ``k`` unseen movies in their cluster's ranking.

    Positions are numbered consecutively across the rankings of all clusters. Each user's mask covers only the top
    ``n_seen + k`` positions, which is enough to leave ``k`` after excluding every movie they have seen.
    """
    n_seen = block.fits[0].astype(np.int64)
    scores = block.fits[1:]
    user_clusters = (scores == scores.max(axis=0)).argmax(axis=0)
    depths = np.where(n_seen, np.minimum(n_seen + k, n_movies), 0)
    starts = np.append(0, np.cumsum(depths))
    is_unseen = np.ones(starts[-1], bool)
    for slab in block.tiles.keys() & block.charted.keys():
        (movies, viewer_counts, user_idx), (candidate_ids, global_positions) = (
            block.tiles[slab],
            block.charted[slab],
        )
        movie_idx = np.searchsorted(movies, candidate_ids)
        is_in_tile = (movies.take(movie_idx, mode="clip") == candidate_ids) & (
            candidate_ids != _SENTINEL_ID
        )
        cluster_idx, position = np.divmod(global_positions[is_in_tile] - 1, n_movies)
        positions = np.full((len(scores), len(movies)), n_movies)
        positions[cluster_idx, movie_idx[is_in_tile]] = position
        seen_positions = positions[
            user_clusters[user_idx], np.arange(len(movies)).repeat(viewer_counts)
        ]
        is_excluded = (seen_positions < depths[user_idx]) & (
            block.roster[user_idx] != _SENTINEL_ID
        )
        is_unseen[starts[user_idx[is_excluded]] + seen_positions[is_excluded]] = False
    for first_user in range(0, len(depths), _LISTED_USERS):
        batch_starts = starts[first_user : first_user + _LISTED_USERS + 1]
        unseen_idx = batch_starts[0] + np.flatnonzero(
            is_unseen[batch_starts[0] : batch_starts[-1]]
        )
        bounds = np.searchsorted(unseen_idx, batch_starts)
        user_idx = np.arange(len(bounds) - 1).repeat(np.diff(bounds))
        ranks = (1 + np.arange(len(unseen_idx)) - bounds[user_idx]).astype(np.int32)
        user_idx = first_user + user_idx[ranks <= k]
        unseen_idx = unseen_idx[ranks <= k]
        ranks = ranks[ranks <= k]
        global_positions = (
            user_clusters[user_idx] * n_movies + unseen_idx - starts[user_idx] + 1
        )
        yield pa.record_batch(
            {
                "user_id": block.roster[user_idx],
                "rank": ranks,
                "place": global_positions,
            }
        )


def recommend_movies(
    ratings: DataFrame, k: int = 10, n_tastes: int = 16, passes: int = 6
) -> DataFrame:
    """Recommend ``k`` movies per user that others have rated and they have not, as ``user_id, rank, movie_id``.

    All ratings are used and every cluster ranks all movies, so a user gets fewer than ``k`` recommendations only
    when no unseen movies remain.
    """
    cluster_cols = [f"taste_{i}" for i in range(n_tastes)]
    with ScratchSpace() as scratch:
        tiles = _Tiles.store(ratings, scratch)
        lifts = _fit_user_clusters(tiles, cluster_cols, passes, scratch)
        n_movies = lifts.count()
        exploded_lifts = lifts.select(
            "movie_id",
            "audience",
            posexplode(array(*cluster_cols)).alias("taste", "lift"),
        )
        sort_keys = ["taste", (col("lift") + log("audience")).desc(), "movie_id"]
        rankings = add_global_row_number(
            exploded_lifts, sort_keys, "place", growth=n_tastes
        ).select("place", "movie_id")
        # No recommendation can rank lower than the length of the longest user history plus k.
        candidates = scratch.store(
            rankings.filter((col("place") - 1) % max(n_movies, 1) < tiles.longest + k)
        )
        tile_candidates = (
            candidates.groupBy(_hash_bucket("movie_id", tiles.n_slabs).alias("slab"))
            .agg(collect_list(struct("movie_id", "place")).alias("charted"))
            .withColumn("block", explode(sequence(lit(0), lit(tiles.n_blocks - 1))))
        )
        recommendations = tiles.with_lifts(
            lifts, cluster_cols, tile_candidates
        ).mapInArrow(
            lambda batches: _find_unseen_positions(
                _UserBlock(batches, n_tastes), n_movies, k
            ),
            "user_id bigint, rank int, place bigint",
        )
        user_id, movie_id = (
            nullif(col(name), lit(_SENTINEL_ID))
            .cast(ratings.schema[name].dataType)
            .alias(name)
            for name in ("user_id", "movie_id")
        )
        return materialize(
            lookup_join(scratch.store(recommendations), candidates, "place").select(
                user_id, "rank", movie_id
            )
        )
