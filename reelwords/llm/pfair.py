"""Proportionate-fair (Pfair) scheduling of weighted sources, computed in parallel segments.

Time is measured in slots of one block each. Block ``j`` of a source with weight ``w`` is released at ``floor(j / w)``
and due at ``ceil((j + 1) / w)``, and each slot is assigned to the released block with the earliest deadline. After any
number of slots, each source deviates from its target share by less than one block (Baruah, Cohen, Plaxton and Varvel,
"Proportionate progress", 1996).

Blocks due by a given time take priority over all others and leave the same slots free regardless of their order.
The schedule therefore becomes independent of its initial state within the longest release-to-deadline window, so a
task with a warm-up of that length reproduces its segment exactly.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelwords.scaling import get_shuffle_partitions

SLOTS_PER_SEGMENT = 100_000
MAX_BROADCAST_SLOTS = 100_000

_SUBTASK_COLUMNS = ("slot", "number", "turn", "release", "deadline")
_SUBTASK_BATCH_SIZE = 10_000
_SIMPLE_PERIOD, _FINE_PERIOD = 10**6, 2**52


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert positive weights to positive integers with the same proportions, up to double precision.

    Simple fractions use the smallest such integers to keep the schedule's period short.
    """
    total, period = math.fsum(weights), 1
    proportions = [weight / total for weight in weights]
    for proportion in proportions:
        fraction = Fraction(proportion).limit_denominator(_SIMPLE_PERIOD)
        period = math.lcm(period, fraction.denominator)
        if period > _SIMPLE_PERIOD or not math.isclose(
            fraction, proportion, rel_tol=1e-14
        ):
            period = _FINE_PERIOD
            break
    return [max(1, round(proportion * period)) for proportion in proportions]


class PfairSchedule:
    """Block schedule for sources with integer ``shares``, repeating every ``period`` slots."""

    def __init__(self, shares: Sequence[int]) -> None:
        self.shares, self.period = shares, sum(shares)
        self.longest_window = self.period // min(shares, default=1) + 2

    def release(self, source: int, block: int) -> int:
        """Return the earliest slot in which a block can be scheduled."""
        return block * self.period // self.shares[source]

    def deadline(self, source: int, block: int) -> int:
        """Return the exclusive upper bound on a block's slot."""
        return -(-(block + 1) * self.period // self.shares[source])

    def released_blocks(self, n_slots: int) -> list[int]:
        """Return the number of blocks released per source within the first ``n_slots`` slots."""
        return [-(-n_slots * share // self.period) for share in self.shares]

    def _fair_start(self, n_slots: int) -> list[int]:
        """Allocate ``n_slots`` across sources: first to blocks due by then, then to released blocks by deadline."""
        allocated = [n_slots * share // self.period for share in self.shares]
        eligible = [
            source
            for source, limit in enumerate(self.released_blocks(n_slots))
            if limit > allocated[source]
        ]
        for source in sorted(
            eligible, key=lambda src: self.deadline(src, allocated[src])
        )[: n_slots - sum(allocated)]:
            allocated[source] += 1
        return allocated

    def turns(self, start: int, stop: int) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield ``(slot, source, block, release, deadline)`` for each slot in a range, breaking ties by source index."""
        warmup_start = max(0, start - self.longest_window)
        allocated = self._fair_start(warmup_start)
        ready = []
        pending = sorted(
            (self.release(source, block), source)
            for source, block in enumerate(allocated)
        )
        for slot in range(warmup_start, stop):
            while pending and pending[0][0] <= slot:
                release, source = heapq.heappop(pending)
                heapq.heappush(
                    ready, (self.deadline(source, allocated[source]), source, release)
                )
            deadline, source, release = heapq.heappop(ready)
            if slot >= start:
                yield slot, source, allocated[source], release, deadline
            allocated[source] += 1
            heapq.heappush(pending, (self.release(source, allocated[source]), source))

    def timetable(
        self, spark: SparkSession, n_slots: int, stretch_slots: int = SLOTS_PER_SEGMENT
    ) -> DataFrame:
        """Return the first period, truncated to ``n_slots``, as a DataFrame with a join hint based on its size.

        The columns are ``slot``, ``number`` (source index), ``turn`` (block index), ``release`` and ``deadline``.
        """
        n_slots, segment_size = min(n_slots, self.period), max(
            stretch_slots, self.longest_window
        )

        def compute_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                subtasks = self.turns(start, min(start + segment_size, n_slots))
                while rows := list(islice(subtasks, _SUBTASK_BATCH_SIZE)):
                    yield pa.record_batch(
                        list(np.array(rows, np.int64).T), _SUBTASK_COLUMNS
                    )

        starts = spark.range(
            0,
            n_slots,
            segment_size,
            min(n_slots // segment_size + 1, get_shuffle_partitions(spark)),
        )
        schedule = starts.mapInArrow(
            compute_segments, ", ".join(f"{name} bigint" for name in _SUBTASK_COLUMNS)
        )
        return schedule.hint("broadcast" if n_slots <= MAX_BROADCAST_SLOTS else "merge")
