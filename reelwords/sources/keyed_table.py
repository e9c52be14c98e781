"""A Parquet table with upsert support, for clusters without a table format that provides ``MERGE``."""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod
from pyspark.sql.types import StructType

from reelwords.scaling import first_per_group, can_broadcast
from reelwords.sources.datasets import load_dataset, save_dataset
from reelwords.sources.folders import entries, materialize, materialized
from reelwords.sources.tables import create_local_dataframe

logger = logging.getLogger(__name__)

_SEQUENCE_DIGITS = 9
_MERGED_FROM_MARKER = ".from"
_CHANGE_ID_PATTERN = re.compile(r"[A-Za-z0-9_-]+")
_BUCKET_COLUMN = "key_bucket"
_N_BUCKETS = 1 << 16
_MAX_RANGES = 128
# Keep pages small: when every file spans the full bucket range, a lookup reads a page from each file.
_SMALL_PAGE_WRITE_OPTIONS = {"parquet.page.row.count.limit": "256"}


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of numbered changes. Each key resolves by highest ``recency``, then latest change.

    An upsert atomically writes only its own rows to a folder named after the change. Nothing is
    overwritten, so an interrupted upsert leaves the table unchanged and a duplicate one is skipped.

    Rows are sorted by a hash bucket of the ``found_by`` key columns, so a lookup on those columns reads only
    the Parquet pages of the matching buckets. Compaction is tiered: every ``merge_every`` folders in one tier are
    merged into one in the next, so a row is rewritten a logarithmic number of times. Superseded folders
    only prevent their changes from being reapplied, and their contents may be archived.

    Concurrent writers are not supported, and keys must not be null.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    found_by: Sequence[str] = ()
    recency: Sequence[str] = ()
    merge_every: int = 8

    def has_change(self, change_id: str) -> bool:
        """Return whether the upsert ``change_id`` has been committed."""
        return change_id in self._change_folders()

    def read_change(self, change_id: str) -> DataFrame:
        """Read the rows written by the committed upsert ``change_id``."""
        return self._load(self._change_folders()[change_id]).drop(_BUCKET_COLUMN)

    def read(
        self,
        matching: DataFrame | None = None,
        exact: bool = True,
        derived: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Read the current row for each key, optionally semi-joined with ``matching`` on ``found_by``.

        With ``exact=False``, other rows in the same buckets are kept if filtering them out would need a shuffle.
        The ``derived`` columns are computed before deduplication, so their source columns need not be shuffled.
        """
        dfs, derived = [self._load(folder) for folder in self._live_folders()], dict(
            derived or {}
        )
        if not dfs:
            return create_local_dataframe(self.spark, [], self.schema).withColumns(
                derived
            )
        if matching is not None:
            lookup_keys = matching.select(*self.found_by).distinct()
            lookup_keys = lookup_keys if exact else materialize(lookup_keys)
            bucket_filter = self._bucket_filter(lookup_keys)
            dfs = [df.filter(bucket_filter) for df in dfs]
            if exact or can_broadcast(lookup_keys):
                dfs = [
                    df.join(lookup_keys, list(self.found_by), "left_semi") for df in dfs
                ]
        return self._current([df.withColumns(derived) for df in dfs], *derived)

    def upsert(self, df: DataFrame, change_id: str, shuffle: bool = True) -> None:
        """Upsert ``df``, which must have one row per key, unless ``change_id`` is already committed.

        With ``shuffle=False``, rows are only sorted within their existing partitions, which suits very wide rows.
        """
        if not _CHANGE_ID_PATTERN.fullmatch(change_id):
            raise ValueError(
                f"a change id consists of letters, digits, - and _, unlike {change_id!r}"
            )
        changes = self._change_folders()
        if change_id in changes:
            logger.info("%s already has the change %s", self.path, change_id)
            return
        seq_num, n_to_compact = (
            max(map(_parse_sequence_number, changes.values()), default=0) + 1,
            1,
        )
        self._commit(df, seq_num, f"-{change_id}", shuffle)
        while seq_num % (n_to_compact * self.merge_every) == 0:
            n_to_compact *= self.merge_every
        if n_to_compact > 1:
            recent_dfs = [
                self._load(folder)
                for folder in self._live_folders()
                if _parse_sequence_number(folder) > seq_num - n_to_compact
            ]
            self._commit(
                self._current(recent_dfs),
                seq_num,
                f"{_MERGED_FROM_MARKER}{seq_num - n_to_compact + 1}",
            )

    def add(self, increments: DataFrame, change_id: str) -> None:
        """Upsert by adding ``increments``, one row per key, to the stored values of the non-key columns."""
        if self.has_change(change_id):
            return
        sums = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in self.keys
        ]
        with materialized(increments) as deltas:
            existing = self.read(matching=deltas).join(
                deltas, list(self.keys), "left_semi"
            )
            self.upsert(
                deltas.unionByName(existing).groupBy(*self.keys).agg(*sums), change_id
            )

    def _bucket(self) -> Column:
        return pmod(F.hash(*self.found_by), lit(_N_BUCKETS)).alias(_BUCKET_COLUMN)

    def _bucket_filter(self, lookup_keys: DataFrame) -> str:
        """Build a predicate covering the buckets of ``lookup_keys`` with a few ranges, split at the widest gaps."""
        typed_keys = lookup_keys.to(StructType.fromDDL(self.schema))
        buckets = np.sort(
            typed_keys.select(self._bucket()).distinct().toArrow()[_BUCKET_COLUMN]
        )
        split_indices = np.sort(np.argsort(-np.diff(buckets))[: _MAX_RANGES - 1]) + 1
        ranges = (
            f"{_BUCKET_COLUMN} BETWEEN {group[0]} AND {group[-1]}"
            for group in np.split(buckets, split_indices)
            if len(group)
        )
        # Folders written without ``found_by`` have no buckets and need a full scan.
        return " OR ".join([f"{_BUCKET_COLUMN} IS NULL", *ranges])

    def _commit(
        self, df: DataFrame, seq_num: int, suffix: str, shuffle: bool = True
    ) -> None:
        df = df.to(StructType.fromDDL(self.schema))
        if self.found_by:
            bucketed = df.select("*", self._bucket())
            partitioned = (
                bucketed.repartitionByRange(_BUCKET_COLUMN, *self.keys)
                if shuffle
                else bucketed
            )
            df = partitioned.sortWithinPartitions(_BUCKET_COLUMN)
        save_dataset(
            df,
            f"{self.path}/{seq_num:0{_SEQUENCE_DIGITS}d}{suffix}",
            None if shuffle else _SMALL_PAGE_WRITE_OPTIONS,
        )

    def _change_folders(self) -> dict[str, str]:
        return {
            folder.partition("-")[2]: folder
            for folder in entries(self.spark, self.path)
            if "-" in folder
        }

    def _live_folders(self) -> list[str]:
        """Return the folders not superseded by compaction, oldest first."""
        live = []
        for folder in entries(self.spark, self.path):
            if _MERGED_FROM_MARKER in folder:
                live = [
                    older
                    for older in live
                    if _parse_sequence_number(older)
                    < int(folder.partition(_MERGED_FROM_MARKER)[2])
                ]
            live.append(folder)
        return live

    def _load(self, folder: str) -> DataFrame:
        return load_dataset(
            self.spark, f"{self.path}/{folder}", f"{self.schema}, {_BUCKET_COLUMN} int"
        )

    def _current(self, dfs: Sequence[DataFrame], *derived: str) -> DataFrame:
        latest = dfs[0]
        if len(dfs) > 1:
            versions = [
                df.withColumn("_version", lit(version))
                for version, df in enumerate(dfs)
            ]
            newest_first = [desc(name) for name in (*self.recency, "_version")]
            latest = first_per_group(
                reduce(DataFrame.unionByName, versions), self.keys, newest_first
            )
        return latest.select(*StructType.fromDDL(self.schema).names, *derived)


def _parse_sequence_number(folder: str) -> int:
    return int(folder[:_SEQUENCE_DIGITS])
