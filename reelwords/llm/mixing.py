"""Weighted interleaving of data sources using a Pfair schedule.

Each document is assigned a block using prefix sums within its source, then a slot by joining with the schedule, which
avoids a global sort of the corpus. These steps operate on compact keys; full rows are shuffled only once.
"""

from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    isnull,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reelwords.llm.frames import with_exclusive_prefix_sum, unpack_rows
from reelwords.llm.pfair import PfairSchedule, to_integer_shares
from reelwords.scaling import first_per_group, get_shuffle_partitions
from reelwords.sources.folders import materialize
from reelwords.sources.tables import create_local_dataframe

MAX_SOURCES = 50_000

_ROW_KEY = ["draw", "digest"]


def _build_row_key(docs: DataFrame, seed: int) -> list[Column]:
    """Build the key columns: ``draw``, a seeded hash of the id (or row, if the id is null), and ``digest``, a row hash."""
    columns = [col("`{}`".format(name.replace("`", "``"))) for name in docs.columns]
    digest = xxhash64(
        *(
            part
            for column in columns
            for part in (column.isNull(), column.cast("string"))
        )
    )
    random_key = xxhash64(lit(seed), "doc_id", when(isnull("doc_id"), digest))
    return [random_key.alias("draw"), digest.alias("digest")]


def _collect_source_sizes(rows: DataFrame) -> dict[str | None, int]:
    """Collect the total ``units`` per source, sorted by name with nulls last."""
    sizes = rows.groupBy("source").agg(F.sum("units")).take(MAX_SOURCES + 1)
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; group them before mixing"
        )
    return dict(sorted(sizes, key=lambda row: (row.source is None, row.source)))


def _assign_blocks(rows: DataFrame, block_size: int) -> DataFrame:
    """Concatenate each source's rows, repeating them up to its ``quota`` of units, and split the result into blocks.

    ``start`` is a row's offset in the repeated sequence for a given ``epoch``; ``begin`` and ``end`` bound the part
    of the row that falls in ``block``.
    """
    range_bucket = shiftright(
        "draw", 62 - get_shuffle_partitions(rows.sparkSession).bit_length()
    )
    offsets = with_exclusive_prefix_sum(
        rows, ["number"], range_bucket, _ROW_KEY, col("units"), "before"
    ).filter("before < quota")
    blocks_expr = f"sequence(start div {block_size}, (least(start + units, quota) - 1) div {block_size})"
    return (
        offsets.withColumn(
            "epoch", expr("explode(sequence(0, (quota - 1 - before) div size))")
        )
        .withColumn("start", expr("epoch * size + before"))
        .withColumn("block", expr(f"explode({blocks_expr})"))
        .withColumn("begin", expr(f"greatest(start, block * {block_size})"))
        .withColumn("end", expr(f"least(start + units, (block + 1) * {block_size})"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.7,
    block_size: int = 8,
    length: Column | None = None,
    n_slots: int | None = None,
    seed: int = 1,
) -> DataFrame:
    """Interleave documents into a training sequence in which each ``source`` has its target share of every prefix.

    ``weights`` need not be normalized, and sources without a positive weight are excluded. The default weight is the
    source's size raised to ``exponent``, which upsamples small sources. Each source is read in seeded random order,
    ``block_size`` rows per block, and repeats when exhausted. The sequence has ``n_slots`` blocks; by default it ends
    at the deadline by which every row has been used. Raises ``ValueError`` for more than ``MAX_SOURCES`` sources.

    Each row is returned once per occurrence, with its original columns plus its ``position`` in the sequence, ``slot``,
    ``block`` within the source, the block's ``release`` and ``deadline``, the ``epoch`` and the source's normalized
    ``weight``. All indices are zero-based. Null is treated as a separate source. Every row is counted regardless of its
    id and text; rows with the same id are consecutive and ordered by hash. Weights for absent sources are ignored.

    If ``length`` is given (e.g. a token count), sizes and positions use that unit instead of rows, with a minimum of one
    per row. Each occurrence then produces one row per block it spans, with ``piece_start`` and ``piece_length``.
    """
    spark = docs.sparkSession
    key_cols = _build_row_key(docs, seed)
    units = lit(1) if length is None else greatest(length, lit(1))
    rows = materialize(
        docs.select(*key_cols, "source", units.cast("bigint").alias("units"))
    )
    sizes = _collect_source_sizes(rows)
    target_weights = {
        name: size ** exponent if weights is None else weights.get(name, 0)
        for name, size in sizes.items()
    }
    sizes = {name: size for name, size in sizes.items() if target_weights[name] > 0}
    schedule = PfairSchedule(
        to_integer_shares([target_weights[name] for name in sizes])
    )
    if n_slots is None:
        last_blocks = ((size - 1) // block_size for size in sizes.values())
        n_slots = max(map(schedule.deadline, count(), last_blocks), default=0)

    quotas = (n_blocks * block_size for n_blocks in schedule.released_blocks(n_slots))
    source_rows = zip(sizes, count(), sizes.values(), schedule.shares, quotas)
    sources = create_local_dataframe(
        spark,
        source_rows,
        "name string, number bigint, size bigint, share bigint, quota bigint",
    )
    pieces = _assign_blocks(
        rows.join(broadcast(sources), col("source").eqNullSafe(col("name"))), block_size
    )
    scheduled = pieces.withColumn("turn", expr("block % share"))
    scheduled = scheduled.join(schedule.timetable(spark, n_slots), ["number", "turn"])
    period_offset = expr("block div share") * schedule.period
    scheduled = scheduled.withColumns(
        {name: period_offset + col(name) for name in ("slot", "release", "deadline")}
    )

    payloads = first_per_group(
        docs.select(*key_cols, struct("*").alias("row")), _ROW_KEY, ["digest"]
    )
    piece_cols = (
        {}
        if length is None
        else {"piece_start": expr("begin - start"), "piece_length": expr("end - begin")}
    )
    return unpack_rows(
        payloads.hint("merge").join(scheduled.filter(col("slot") < n_slots), _ROW_KEY),
        position=col("slot") * block_size + col("begin") % block_size,
        **{
            name: col(name)
            for name in ("slot", "block", "release", "deadline", "epoch")
        },
        weight=try_divide("share", lit(schedule.period)),
        **piece_cols,
    )
