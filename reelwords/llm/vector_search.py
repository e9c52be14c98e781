"""Approximate nearest neighbour search by inner product, using multi-probe p-stable LSH.

Indexed vectors and query probes are cogrouped by cell, a hash partition of one hash table's buckets. Candidates are
scored exactly within each cell, and the top-k results from all tables are merged. A cell with too many vectors or
queries is salted into a grid of tasks, so a skewed bucket is searched in full without overloading a single task.

Input DataFrames need ``vec_id`` and ``embedding`` columns; other columns are ignored. Rows are deduplicated. A row
is dropped if its id is null, or if its vector is null, all zeros, has a null or non-finite component, or does not
match the most common dimension of the indexed vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from reelwords.llm.arrays import run_start_mask, expand_segments
from reelwords.llm.frames import columns_to_numpy, iter_row_blocks
from reelwords.llm.stable_hashing import StableHashes
from reelwords.scaling import lookup_join
from reelwords.sources.folders import ScratchSpace, materialize

MAX_CELL_COMPONENTS = 1 << 22

_SCORED_SCHEMA = "query_id bigint, vec_id bigint, score double"
_ROW_BATCH_SIZE = 256
_EXACT_BLOCK_COMPONENTS = 1 << 20
_MAX_HASHES = 32
# LSH bucket width, as a multiple of the distance from a query to its neighbours.
_BUCKET_WIDTH_FACTOR = 2.75


@dataclass(frozen=True)
class IndexConfig:
    """Index size limits, and settings for tuning the index to a target recall@k on a bounded query sample."""

    n_tables: int = 8
    max_probes: int = 1_024
    k: int = 20
    target_recall: float = 0.95
    sample_queries: int = 256
    seed: int = 1


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index: the valid ``vectors``, hash functions, probes per query, and recall on the tuning sample."""

    vectors: DataFrame
    dimension: int
    hashes: StableHashes
    n_probes: int
    sample_recall: float


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return (
        df.where(is_valid).select(col("vec_id").cast("bigint"), "embedding").distinct()
    )


def _to_matrix(
    rows: pa.Table | pa.RecordBatch, col_name: str = "embedding"
) -> np.ndarray:
    list_array = (
        rows[col_name].combine_chunks()
        if isinstance(rows, pa.Table)
        else rows[col_name]
    )
    return np.asarray(list_array.flatten(), np.float64).reshape(
        len(rows), -1 if len(rows) else 0
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _ROW_BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), _ROW_BATCH_SIZE)
    )


def _rerank(
    queries: pa.Table,
    rows: pa.Table | pa.RecordBatch,
    candidates: Iterator[np.ndarray | slice],
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` candidates by exact inner product, excluding itself and breaking ties by id."""
    ids = np.asarray(rows["vec_id"])
    vectors = _to_matrix(rows)
    query_ids = np.asarray(queries["vec_id"])
    result_ids = [ids[:0]]
    result_scores = [np.empty(0)]
    for query_id, query, candidate_idx in zip(
        query_ids, _to_matrix(queries), candidates
    ):
        # Unlike a matrix product, einsum sums every row in the same order, so equal vectors tie exactly.
        scores = np.einsum("nd,d->n", vectors[candidate_idx], query)
        candidate_ids = ids[candidate_idx]
        top_idx = np.flatnonzero(candidate_ids != query_id)
        if len(top_idx) > k:
            top_idx = top_idx[scores[top_idx] >= np.partition(scores[top_idx], -k)[-k]]
        top_idx = top_idx[np.lexsort([candidate_ids[top_idx], -scores[top_idx]])[:k]]
        result_ids.append(candidate_ids[top_idx])
        result_scores.append(scores[top_idx])
    result_query_ids = np.repeat(
        query_ids, np.array([len(top_ids) for top_ids in result_ids[1:]], np.int64)
    )
    return pa.table(
        {
            "query_id": result_query_ids,
            "vec_id": np.concatenate(result_ids),
            "score": np.concatenate(result_scores),
        }
    )


def _merge_top_k(scored: DataFrame, k: int) -> DataFrame:
    """Rank each query's candidates, deduplicating across hash tables. Map tasks keep only the top ``k``."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        scored.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(col("rank") <= k)
        .distinct()
    )


def _brute_force_search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Find the exact nearest neighbours by scoring size-limited blocks of queries against all vectors."""

    def search_block(block: pa.Table) -> DataFrame:
        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _rerank(block, batch, repeat(slice(None)), k).to_batches()

        return materialize(
            _merge_top_k(vectors.mapInArrow(score_batches, _SCORED_SCHEMA), k)
        )

    schema = to_arrow_schema(queries.schema)
    blocks = iter_row_blocks(
        queries, _EXACT_BLOCK_COMPONENTS, lambda row: len(row.embedding)
    )
    results = [
        search_block(pa.Table.from_pylist([row.asDict() for row in block], schema))
        for block in blocks
    ]
    return reduce(DataFrame.unionByName, results)


def _count_required_probes(
    hashes: StableHashes, pairs: pa.Table, max_probes: int
) -> np.ndarray:
    """Count the probes needed to find each true neighbour of each query, or infinity if ``max_probes`` is too few."""
    _, first_idx, query_indices = np.unique(
        pairs["query_id"], return_index=True, return_inverse=True
    )
    probes = hashes.probes(_to_matrix(pairs, "query")[first_idx], max_probes)
    hits = np.array(
        [
            np.isin(probes[i], buckets)
            for i, buckets in zip(query_indices, hashes.buckets(_to_matrix(pairs)))
        ]
    )
    return np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf)


def _tune_hash_tables(
    pairs: pa.Table, n_vectors: int, max_norm: float, config: IndexConfig
) -> tuple[StableHashes, int, float]:
    """Find the most selective hash tables that reach the target recall within the probe limit.

    Return the hash functions, the required number of probes and the measured recall.
    """
    queries = _to_matrix(pairs, "query")
    cosines = np.asarray(pairs["score"]) / np.linalg.norm(queries, axis=1) / max_norm
    distance = np.quantile(
        np.sqrt(np.maximum(2 - 2 * cosines, 1e-6)), config.target_recall
    )
    width = _BUCKET_WIDTH_FACTOR * distance
    n_hashes = min(_MAX_HASHES, n_vectors.bit_length())
    while True:
        hashes = StableHashes.draw(
            (config.n_tables, n_hashes), queries.shape[1], width, max_norm, config.seed
        )
        required_probes = np.sort(
            _count_required_probes(hashes, pairs, config.max_probes)
        )
        n_probes = max(
            required_probes[math.ceil(config.target_recall * len(required_probes)) - 1],
            config.n_tables,
        )
        if n_probes < np.inf:
            return (
                hashes,
                int(n_probes),
                float(
                    np.isfinite(
                        _count_required_probes(hashes, pairs, int(n_probes))
                    ).mean()
                ),
            )
        width, n_hashes = (width, n_hashes - 1) if n_hashes > 1 else (2 * width, 1)


def build_index(df: DataFrame, config: IndexConfig = IndexConfig()) -> VectorIndex:
    """Build an LSH index over all valid vectors.

    The bucket width, hash count and probe count are tuned against the exact neighbours of sampled queries.
    """
    vectors = materialize(_filter_valid_vectors(df))
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, value: acc + F.pow(value, 2)
    )
    dimension_stats = vectors.groupBy(size("embedding").alias("length")).agg(
        count("*").alias("n"), sqrt(F.max(squared_norm))
    )
    dimension, n_vectors, max_norm = dimension_stats.orderBy(
        desc("n"), "length"
    ).first() or (1, 0, 1.0)
    vectors = vectors.where(size("embedding") == dimension)

    with ScratchSpace() as scratch:
        randomly_ordered = vectors.orderBy(
            xxhash64(lit(config.seed), "vec_id"), "embedding"
        )
        sample = scratch.store(randomly_ordered.limit(config.sample_queries))
        ground_truth = _brute_force_search(vectors, sample, config.k).join(
            broadcast(sample.toDF("query_id", "query")), "query_id"
        )
        pairs = vectors.join(broadcast(ground_truth), "vec_id").toArrow()
    if not len(pairs):
        default_hashes = StableHashes.draw(
            (config.n_tables, 1), dimension, _BUCKET_WIDTH_FACTOR, max_norm, config.seed
        )
        return VectorIndex(vectors, dimension, default_hashes, config.max_probes, 1.0)
    return VectorIndex(
        vectors, dimension, *_tune_hash_tables(pairs, n_vectors, max_norm, config)
    )


def _assign_cells(buckets: np.ndarray, cells_per_table: int) -> np.ndarray:
    return (buckets >> 8) % cells_per_table << 8 | buckets & 0xFF


def _build_table_entries(index: VectorIndex, cells_per_table: int) -> DataFrame:
    """Return one row per indexed vector and hash table, with its ``bucket`` and ``cell``."""
    hashes = index.hashes

    @arrow_udf("array<struct<bucket: bigint, cell: bigint>>")
    def assign_buckets(embeddings: pa.Array) -> pa.Array:
        buckets = hashes.buckets(_to_matrix(pa.record_batch({"embedding": embeddings})))
        fields = [buckets.ravel(), _assign_cells(buckets.ravel(), cells_per_table)]
        offsets = np.arange(0, buckets.size + 1, buckets.shape[1])
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["bucket", "cell"])
        )

    return index.vectors.select(
        "vec_id", "embedding", inline(assign_buckets("embedding"))
    )


def _build_query_probes(
    index: VectorIndex, queries: DataFrame, cells_per_table: int
) -> DataFrame:
    """Return one row per query and probed ``cell``, with the ``buckets`` to search there in probe order."""
    hashes, n_probes = index.hashes, index.n_probes

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            probes = hashes.probes(_to_matrix(batch), n_probes)
            cell_order = np.argsort(
                _assign_cells(probes, cells_per_table), axis=1, kind="stable"
            )
            buckets = np.take_along_axis(probes, cell_order, axis=1).ravel()
            cells = _assign_cells(buckets, cells_per_table)
            query_idx = np.arange(probes.size) // probes.shape[1]
            starts = np.flatnonzero(run_start_mask(cells) | run_start_mask(query_idx))
            query_cells = batch.take(query_idx[starts]).append_column(
                "cell", pa.array(cells[starts])
            )
            yield query_cells.append_column(
                "buckets",
                pa.ListArray.from_arrays(np.append(starts, probes.size), buckets),
            )

    return queries.mapInArrow(
        generate_probes, f"{queries.schema.toDDL()}, cell bigint, buckets array<bigint>"
    )


def _search_cell(entries: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    entries, probes = entries.sort_by("bucket"), probes if len(entries) else probes[:0]
    [entry_buckets] = columns_to_numpy(entries, "bucket")

    def iter_candidates() -> Iterator[np.ndarray]:
        for buckets in probes["buckets"]:
            starts, ends = (
                np.searchsorted(entry_buckets, buckets.values.to_numpy(), side)
                for side in ("left", "right")
            )
            bucket_idx, offsets = expand_segments(ends - starts)
            yield starts[bucket_idx] + offsets

    return _rerank(probes, entries, iter_candidates(), k)


def _salt_and_replicate(
    df: DataFrame, grid: DataFrame, salt_axis: str, replica_axis: str
) -> GroupedData:
    """Salt each cell's rows along one axis of its task grid and replicate them along the other."""
    salted = lookup_join(df, grid, "cell").withColumn(
        salt_axis, pmod(xxhash64("vec_id"), salt_axis)
    )
    return salted.withColumn(
        replica_axis, explode(sequence(lit(0), col(replica_axis) - 1))
    ).groupBy("cell", "x", "y")


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    cell_components: int = MAX_CELL_COMPONENTS,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each valid query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner product in double
    precision. Ties are broken by ascending id, and the row with the query's own id is excluded. Queries with fewer
    than ``k`` candidates fall back to brute-force search, so fewer than ``k`` results are returned only if the index
    is too small. Each task holds about ``cell_components`` vector components from each side of the cogroup.
    """
    # Each probed cell adds another top-k list to merge, so cells are as large as a task can hold.
    rows_per_cell = max(1, cell_components // index.dimension)
    cells_per_table = index.vectors.count() // rows_per_cell + 1

    def count_salts(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(count("*") / rows_per_cell).alias(axis))

    with ScratchSpace() as scratch:
        queries = scratch.store(
            _filter_valid_vectors(queries).where(size("embedding") == index.dimension)
        )
        entries = _build_table_entries(index, cells_per_table)
        probes = scratch.store(_build_query_probes(index, queries, cells_per_table))
        grid = scratch.store(
            count_salts(entries, "x").join(count_salts(probes, "y"), "cell")
        )
        cells = _salt_and_replicate(entries, grid, "x", "y").cogroup(
            _salt_and_replicate(probes, grid, "y", "x")
        )
        neighbours = materialize(
            _merge_top_k(
                cells.applyInArrow(
                    lambda left, right: _search_cell(left, right, k), _SCORED_SCHEMA
                ),
                k,
            )
        )
        complete_query_ids = neighbours.where(col("rank") == k).select(
            col("query_id").alias("vec_id")
        )
        incomplete_queries = queries.join(complete_query_ids, "vec_id", "left_anti")
        if incomplete_queries.isEmpty():
            return neighbours
        return _merge_top_k(
            neighbours.unionByName(
                _brute_force_search(index.vectors, incomplete_queries, k)
            ),
            k,
        )


def find_exact_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = 20
) -> DataFrame:
    """Return the ground truth for ``find_nearest_neighbours``. Intended for measuring recall on a query sample."""
    return _brute_force_search(
        index.vectors,
        _filter_valid_vectors(queries).where(size("embedding") == index.dimension),
        k,
    )
