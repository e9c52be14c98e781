"""Distributed suffix array and LCP array construction for finding repeats in symbol sequences.

Each sequence is a document, given as rows of ``DOC_KEY``, ``pos`` and ``symbol``. Positions may have gaps; a suffix
ends at the first gap. Identical suffixes form an equivalence class and share a rank.
"""

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from reelwords.llm.frames import DOC_KEY, columns_to_numpy, with_exclusive_prefix_sum
from reelwords.scaling import SALT_COLUMN, Salting, lookup_join, get_shuffle_partitions
from reelwords.sources.folders import ScratchSpace

MAX_BLOCK_SUFFIXES = 250_000

_POSITION_KEY = (*DOC_KEY, "pos")
_OTHER_POSITION_KEY = tuple(f"other_{name}" for name in _POSITION_KEY)


def _with_lookahead_rank(suffixes: DataFrame, prefix_len: int) -> DataFrame:
    """Add the rank, depth and ``open`` flag of the suffix ``prefix_len`` positions ahead.

    ``asked`` flags the suffixes whose own rank is looked up by an open suffix.
    """
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("pos")
    lead_window, lag_window = (
        doc_window.rangeBetween(offset, offset) for offset in (prefix_len, -prefix_len)
    )
    return suffixes.withColumns(
        {
            "next": coalesce(F.max("rank").over(lead_window), lit(-1)),
            "next_depth": coalesce(F.max("depth").over(lead_window), lit(0)),
            "next_open": coalesce(F.max("open").over(lead_window), lit(False)),
            "asked": coalesce(F.max("open").over(lag_window), lit(False)),
        }
    )


def _prefix_doubling_step(
    rank_pairs: DataFrame, prefix_len: int, stripe_ranks: int
) -> DataFrame:
    """Refine ranks on ``prefix_len`` symbols into ranks on twice as many by sorting each class on ``next``.

    A suffix stays ``open`` while its rank is tied and it has symbols left to compare. A closed suffix is ``needed``
    as long as an open one may still look up its rank. Classes are counted and joined per ``SALT_COLUMN``, which
    splits a hot key without replicating rows.
    """
    salted_counts = (
        rank_pairs.filter("open")
        .groupBy("rank", "next", SALT_COLUMN)
        .agg(count("*").alias("members"))
    )
    stripe = expr(f"next div {stripe_ranks}")
    rank_offsets = with_exclusive_prefix_sum(
        salted_counts,
        ["rank"],
        stripe,
        ["next"],
        col("members"),
        "offset",
        tied_as="count",
    )
    stays_open = col("open") & col("next_open") & (col("count") > 1)
    return rank_pairs.join(rank_offsets, ["rank", "next", SALT_COLUMN], "left").select(
        *_POSITION_KEY,
        "symbol",
        SALT_COLUMN,
        (col("rank") + coalesce("offset", lit(0))).alias("rank"),
        (col("depth") + when(col("open"), col("next_depth")).otherwise(0)).alias(
            "depth"
        ),
        when(col("offset") > 0, prefix_len)
        .otherwise(col("parted_at"))
        .alias("parted_at"),
        stays_open.alias("open"),
        (stays_open | col("asked")).alias("needed"),
    )


def rank_suffixes(
    symbols: DataFrame, stripe_ranks: int, scratch: ScratchSpace
) -> DataFrame:
    """Rank all suffixes by prefix doubling with discarding (Dementiev et al., 2008).

    Each ``symbol`` must equal the number of rows with a smaller symbol. In the result, ``rank`` is the number of
    smaller suffixes, and ``parted_at`` is the prefix length of the pass that split the class from its predecessor,
    or 0 if their first symbols differ. ``depth`` is the suffix length if the class has more than one member.
    """
    initial_cols = {
        "rank": col("symbol"),
        "depth": lit(1),
        "parted_at": lit(0),
        "open": lit(True),
    }
    # Suffixes in a class share their first symbol, so salting the hot symbols once handles skew in every pass.
    salted = Salting.measure(symbols, "symbol").split(symbols)
    rank_pairs = scratch.store(
        _with_lookahead_rank(salted.withColumns(initial_cols), 1)
    )
    finished = []
    prefix_len = 1
    while True:
        ranked = scratch.store(
            _with_lookahead_rank(
                _prefix_doubling_step(rank_pairs, prefix_len, stripe_ranks),
                2 * prefix_len,
            )
        )
        if ranked.filter("open").isEmpty():
            return (
                reduce(DataFrame.unionByName, finished, ranked)
                .select(*symbols.columns, *initial_cols)
                .drop("open")
            )
        finished.append(ranked.filter("not needed"))
        rank_pairs = ranked.filter("needed")
        prefix_len = 2 * prefix_len


def compute_lcp(
    classes: DataFrame, symbols: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``rank`` and common prefix length ``lcp`` of each class that shares a prefix with its predecessor.

    If two adjacent suffixes are still adjacent after advancing one position, their LCP is one more than that of
    the advanced pair. So only the last pair of such a chain is compared (Kärkkäinen, Manzini and Puglisi,
    "Permuted longest-common-prefix array", 2009), and only at offsets between ``parted_at`` and twice that.
    """
    predecessors = classes.select(col("rank") + col("size"), *_POSITION_KEY).toDF(
        "rank", *_OTHER_POSITION_KEY
    )
    pairs = (
        classes.filter("parted_at > 0")
        .select("rank", "parted_at", *_POSITION_KEY)
        .join(predecessors, "rank")
    )
    desc_window = Window.partitionBy(*DOC_KEY).orderBy(desc("pos"))
    deltas = {"pos": 1, "other_id": 0, "other_variant": 0, "other_pos": 1}
    is_reducible = reduce(
        and_,
        (
            lag(name).over(desc_window).eqNullSafe(col(name) + delta)
            for name, delta in deltas.items()
        ),
    )
    with_chain_ends = pairs.withColumn("last", when(~is_reducible, col("pos")))
    chained = scratch.store(
        with_chain_ends.withColumn("last", F.min("last").over(desc_window))
    )

    offsets = explode(sequence("parted_at", 2 * col("parted_at") - 1))
    probes = chained.filter("pos = last").withColumn("offset", offsets)
    for join_keys, name in (
        (_POSITION_KEY, "symbol"),
        (_OTHER_POSITION_KEY, "other_symbol"),
    ):
        shifted = probes.withColumn(join_keys[-1], col(join_keys[-1]) + col("offset"))
        probes = shifted.join(
            symbols.select(*_POSITION_KEY, "symbol").toDF(*join_keys, name),
            list(join_keys),
            "left",
        )
    mismatches = probes.filter("(symbol = other_symbol) is not true")
    irreducible_lcp = mismatches.groupBy(*DOC_KEY, "last").agg(
        F.min("offset").alias("lcp")
    )
    return chained.join(irreducible_lcp, [*DOC_KEY, "last"]).select(
        "rank", expr("lcp + last - pos").alias("lcp")
    )


def longest_previous_factors(positions: list[int], lcp: list[int]) -> list[int]:
    """Return, for each suffix array entry, the depth of its deepest LCP interval that contains an earlier entry.

    Intervals are traversed bottom-up, each propagating its earliest entry to its parent. ``lcp[i]`` is the LCP of
    entries ``i - 1`` and ``i``, and a smaller value in ``positions`` means earlier in the corpus.
    """
    match_lengths, stack = [0] * len(positions), []
    for earliest, next_lcp in enumerate([*lcp[1:], 0]):
        while stack and stack[-1][0] >= next_lcp:
            depth, other = stack.pop()
            earliest, later = (
                (earliest, other)
                if positions[earliest] < positions[other]
                else (other, earliest)
            )
            match_lengths[later] = depth
        stack.append((next_lcp, earliest))
    return match_lengths


def _scan_lcp_block(block: pa.Table) -> pa.Table:
    """Add ``run``, the longest previous factor of each class within one block of the suffix array.

    Only classes whose position is a running minimum from either block boundary can affect, or be affected by, other
    blocks. Their ``lcp`` is recomputed against the previous such class; for all other classes it is set to null.
    """
    block = block.sort_by("rank").select(["rank", "symbol", *_POSITION_KEY, "lcp"])
    symbol, lcp = columns_to_numpy(block, "symbol", "lcp")
    positions = np.argsort(
        np.lexsort(columns_to_numpy(block, *reversed(_POSITION_KEY)))
    )
    is_left_min = (positions == np.minimum.accumulate(positions)) & (
        symbol == symbol[0]
    )
    is_right_min = (positions == np.minimum.accumulate(positions[::-1])[::-1]) & (
        symbol == symbol[-1]
    )
    boundary_idx = np.flatnonzero(is_left_min | is_right_min)
    boundary_lcp = lcp.copy()
    boundary_lcp[boundary_idx] = np.minimum.reduceat(
        lcp, np.append(0, boundary_idx[:-1] + 1)
    )
    block = block.drop_columns("lcp").append_column(
        "lcp", pa.array(boundary_lcp, mask=~(is_left_min | is_right_min))
    )
    return block.append_column(
        "run",
        pa.array(
            longest_previous_factors(positions.tolist(), lcp.tolist()), pa.int32()
        ),
    )


def find_earlier_matches(
    symbols: DataFrame, scratch: ScratchSpace, max_block: int = MAX_BLOCK_SUFFIXES
) -> DataFrame:
    """Return rows of ``DOC_KEY``, ``pos`` and ``run``, where the ``run`` symbols from ``pos`` also occur earlier.

    Occurrences are ordered by document key and position. A position may have several rows, one of which holds its
    longest match. The suffix array is scanned in blocks of at most ``max_block`` ranks, then across block boundaries.
    """
    stripe_ranks = symbols.count() // get_shuffle_partitions(symbols.sparkSession) + 1
    suffixes = rank_suffixes(symbols, stripe_ranks, scratch)
    first_position = F.min(struct(*_POSITION_KEY)).alias("first")
    classes = suffixes.groupBy("rank", "symbol", "parted_at").agg(
        count("*").alias("size"), first_position
    )
    classes = scratch.store(
        classes.select("rank", "symbol", "parted_at", "size", "first.*")
    )

    entries = classes.join(
        compute_lcp(classes, symbols, scratch), "rank", "left"
    ).fillna({"lcp": 0})
    blocks = entries.withColumn(
        "block", expr(f"rank div {min(max_block, stripe_ranks // 4 + 1)}")
    ).groupBy("block")
    schema = "rank bigint, symbol bigint, id bigint, variant bigint, pos int, lcp int, run int"
    within_block = scratch.store(blocks.applyInArrow(_scan_lcp_block, schema))
    cross_block = (
        within_block.filter("lcp is not null")
        .groupBy("symbol")
        .applyInArrow(_scan_lcp_block, schema)
    )

    first_occurrences = classes.filter("size > 1").select(
        "rank", struct(*_POSITION_KEY).alias("first")
    )
    duplicates = lookup_join(suffixes, first_occurrences, "rank").filter(
        struct(*_POSITION_KEY) != col("first")
    )
    class_matches = (
        within_block.unionByName(cross_block)
        .filter("run > 0")
        .select(*_POSITION_KEY, "run")
    )
    return class_matches.unionByName(
        duplicates.select(*_POSITION_KEY, col("depth").alias("run"))
    )
