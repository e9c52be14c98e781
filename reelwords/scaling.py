"""Partitioning, join and ranking utilities for large tables and skewed keys."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from reelwords.sources.folders import checkpoint
from reelwords.sources.tables import create_local_dataframe

SALT_COLUMN = "_salt"
SEGMENT_COLUMN = "segment"

_ROW_GROUP_BYTES = 128 << 20
_RANGE_BYTES = 16 << 20
_SAMPLE_BYTES = 1 << 20
_MIN_SAMPLE_FRACTION = 0.001
_TASK_ROWS = 1_000_000
_MAX_HASH_BUILD_BYTES = 16 << 20

# Hot values per key column, for each DataFrame already sampled for skew.
_skew_stats_cache: WeakKeyDictionary[DataFrame, dict[str, tuple]] = WeakKeyDictionary()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Whether ``frame`` is known to be within ``spark.sql.autoBroadcastJoinThreshold``.

    The estimate takes no account of the rows that an ``explode`` adds, so such a frame never qualifies.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        estimate_size_bytes(df) <= threshold
        and "Generate " not in df._jdf.queryExecution().optimizedPlan().toString()
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input with too few row groups to use all cores, ahead of expensive per-row work.

    A large input already has enough splits and is not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if estimate_size_bytes(df) < n_cores * _ROW_GROUP_BYTES
        else df
    )


def repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys``, choosing the partition count based on ``n_rows``.

    This keeps the data sorted or grouped per task constant as the input grows, regardless of the session's number
    of shuffle partitions. Small inputs are left to adaptive query execution (AQE).
    """
    spark = df.sparkSession
    n_partitions = math.ceil(n_rows / _TASK_ROWS)
    n_cores = spark.sparkContext.defaultParallelism
    if n_partitions <= min(n_cores, get_shuffle_partitions(spark)):
        return df.repartition(*keys)
    return df.repartition(max(n_partitions, n_cores), *keys)


def hint_shuffle_hash(table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting, if ``table`` is small per partition but cannot be broadcast."""
    is_small = estimate_size_bytes(
        table
    ) <= _MAX_HASH_BUILD_BYTES * get_shuffle_partitions(table.sparkSession)
    return (
        table.hint("shuffle_hash") if is_small and not can_broadcast(table) else table
    )


def hot_values(df: DataFrame, key: str) -> tuple:
    """Return the values of ``key`` that, based on a sample, each exceed half an average shuffle partition.

    This threshold yields fewer than two values per shuffle partition. All ``*_id`` columns are sampled in the same
    pass, and the results are cached for the lifetime of ``df`` so that later joins do not need another scan.
    """
    skew_stats = _skew_stats_cache.setdefault(df, {})
    if key not in skew_stats:
        keys = sorted(
            {key, *(name for name in df.columns if name.endswith("_id"))}
            - skew_stats.keys()
        )
        fraction = min(
            1.0,
            max(_MIN_SAMPLE_FRACTION, _SAMPLE_BYTES / max(1, estimate_size_bytes(df))),
        )
        counts_df = (
            df.select(keys)
            .sample(fraction, seed=1)
            .groupingSets([[name] for name in keys], *keys)
            .count()
        )
        n_sampled = counts_df.select(F.sum("count") / len(keys)).scalar()
        hot_rows = counts_df.filter(
            col("count") * 2 * get_shuffle_partitions(df.sparkSession) > n_sampled
        ).collect()
        skew_stats |= {
            name: tuple(row[name] for row in hot_rows if row[name] is not None)
            for name in keys
        }
    return skew_stats[key]


@dataclass(frozen=True)
class Salting:
    """Salts a skewed join key to spread it across tasks. Join on ``[key, SALT_COLUMN]`` instead of ``key``."""

    key: str
    hot_values: tuple
    n_salts: int

    @classmethod
    def measure(cls, df: DataFrame, key: str) -> "Salting":
        """Create a ``Salting`` for the ``hot_values`` of ``df``, with one salt per shuffle partition."""
        return cls(key, hot_values(df, key), get_shuffle_partitions(df.sparkSession))

    def split(self, df: DataFrame) -> DataFrame:
        """Add a hash-based salt to rows with a hot or null key; all other rows get salt 0.

        The salt depends only on the row's values, so task retries are deterministic and the optimizer can still
        push later filters down to the scan. Exact duplicates get the same salt. If they make a partition too
        large, AQE splits it, since both sides of a salted join are plain shuffles.
        """
        is_hot = isnull(self.key) | col(self.key).isin(*self.hot_values)
        return df.withColumn(
            SALT_COLUMN,
            when(is_hot, pmod(F.hash(*df.columns), lit(self.n_salts))).otherwise(0),
        )

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate the lookup table's hot-key rows once per salt value."""
        max_salt = when(
            col(self.key).isin(*self.hot_values), self.n_salts - 1
        ).otherwise(0)
        return table.withColumn(SALT_COLUMN, explode(sequence(lit(0), max_salt)))


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    skew_of: DataFrame | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to a lookup ``table`` with few rows per key.

    The table is broadcast if it is within the session's broadcast threshold. Otherwise a shuffle join is used,
    with the hot keys salted. Hot keys are sampled from ``skew_of``, a cheaper DataFrame with the same keys,
    or from ``df`` by default. ``how`` is inner, left, left_semi or left_anti, and ``also_on`` lists additional
    join keys.
    """
    if can_broadcast(table):
        return df.join(broadcast(table), [key, *also_on], how)
    salting = Salting.measure(df if skew_of is None else skew_of, key)
    return (
        salting.split(df)
        .join(salting.copy(table), [key, SALT_COLUMN, *also_on], how)
        .drop(SALT_COLUMN)
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def repeated_lookup(
    df: DataFrame, reference_df: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield an inner lookup join function for repeatedly joining ``df`` to tables the size of ``reference_df``.

    If such tables are too large to broadcast, ``df`` is salted, partitioned and cached once, so that each
    iteration shuffles only the lookup table. The cache is released when the ``with`` block exits.
    """
    if can_broadcast(reference_df):
        yield lambda table: df.join(broadcast(table), key)
        return
    salting = Salting.measure(df, key)
    partitioned_df = salting.split(df).repartition(
        get_shuffle_partitions(df.sparkSession), key, SALT_COLUMN
    )
    with cached(partitioned_df.sortWithinPartitions(key, SALT_COLUMN)) as cached_df:
        yield lambda table: cached_df.join(
            salting.copy(table), [key, SALT_COLUMN]
        ).drop(SALT_COLUMN)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in the column named by ``rank``.

    Spark applies the limit inside every map task, so even a skewed group shuffles only ``k`` rows per task.
    This holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank, row_number).filter(col(rank) <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group; see ``top_per_group``."""
    return top_per_group(df, group_cols, order, 1, "_rank").drop("_rank")


def collect_ranked_list(value: Column | str) -> Column:
    """Aggregate ``value`` into an array ordered by rank, for the small groups returned by ``top_per_group``."""
    value_col = col(value) if isinstance(value, str) else value
    return sort_array(collect_list(struct("rank", value_col.alias("entry"))))["entry"]


def assign_range_segments(
    df: DataFrame, order: Sequence[Column | str], growth: float = 1
) -> DataFrame:
    """Range-partition ``df`` by ``order`` into evenly sized segments, numbered in ``SEGMENT_COLUMN``.

    A running total can then be computed per segment and offset by the totals of the preceding segments,
    instead of in a single task. There is one segment per core, or more if the data size requires it.
    ``growth`` scales the optimizer's size estimate to cover expansion it cannot predict. Spark determines
    range boundaries by sampling, so the result is checkpointed to keep them stable.
    """
    spark = df.sparkSession
    n_partitions = min(
        get_shuffle_partitions(spark),
        math.ceil(growth * estimate_size_bytes(df) / _RANGE_BYTES),
    )
    partitioned_df = df.repartitionByRange(
        max(spark.sparkContext.defaultParallelism, n_partitions), *order
    )
    return checkpoint(partitioned_df.withColumn(SEGMENT_COLUMN, spark_partition_id()))


def add_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str, growth: float = 1
) -> DataFrame:
    """Number rows from 1 in a total ``order`` without a single-partition window; see ``assign_range_segments``."""
    segmented_df = assign_range_segments(df, order, growth)
    segment_counts = dict(
        sorted(segmented_df.groupBy(SEGMENT_COLUMN).count().collect())
    )
    offsets = zip(segment_counts, accumulate(segment_counts.values(), initial=0))
    offsets_df = create_local_dataframe(
        df.sparkSession, offsets, f"{SEGMENT_COLUMN} int, _before bigint"
    )
    segment_row_number = F.row_number().over(
        Window.partitionBy(SEGMENT_COLUMN).orderBy(*order)
    )
    return (
        segmented_df.join(offsets_df, SEGMENT_COLUMN)
        .withColumn(output_col, col("_before") + segment_row_number)
        .drop(SEGMENT_COLUMN, "_before")
    )
