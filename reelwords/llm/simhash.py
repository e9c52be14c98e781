"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing.

For any ``radius`` bit positions, a covering family of bit masks (Pagh, "Locality-sensitive hashing without false
negatives", 2016) contains a mask that clears all of them. Every pair of fingerprints within that Hamming distance is
therefore equal under at least one mask, so only fingerprints with the same masked value need to be compared.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from reelwords.llm.arrays import unpack_bits, pack_bits, run_start_mask
from reelwords.llm.frames import (
    DOC_KEY,
    document_key,
    columns_to_numpy,
    make_text_udf,
    unpack_rows,
)
from reelwords.operators.components import connected_components, merge_roots
from reelwords.scaling import first_per_group, lookup_join, get_shuffle_partitions
from reelwords.sources.folders import ScratchSpace, materialize, materialized

SEED = 42
MAX_BUCKET_SIZE = 4_096

_ROWS_PER_GROUP = 200_000
_VOTE_BATCH_SIZE = 1 << 16


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = sum(
        unpack_bits(hashes[start : start + _VOTE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint32
        )
        for start in range(0, len(hashes), _VOTE_BATCH_SIZE)
    )
    return int(pack_bits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in more than half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is treated as a single shingle. Null texts and texts without words hash to 0.
    """
    return make_text_udf(
        lambda texts: pa.array(
            [_compute_fingerprint(value, shingle_words) for value in texts], pa.int64()
        ),
        "bigint",
    )(text)


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return masks that all include ``fixed_bits``, such that any ``radius`` other bits are cleared by some mask.

    The remaining positions are labelled round-robin with the non-zero vectors of ``radius + 1`` bits. Each vector's
    mask includes the positions whose label has an odd dot product with it. For any ``radius`` labels, some non-zero
    vector is orthogonal to all of them. Masks are signed to match Spark's long type.
    """
    vectors = range(1, 2 << radius)
    free_bits = [position for position in range(64) if not fixed_bits >> position & 1]
    masks = []
    for vector in vectors:
        set_bits = (
            bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & vector).bit_count() % 2
        )
        masks.append(
            fixed_bits | sum(-(1 << bit) if bit == 63 else 1 << bit for bit in set_bits)
        )
    return sorted(set(masks))


def _iter_bounded_buckets(
    fingerprints: DataFrame, radius: int, max_bucket: int, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``fingerprint``, ``mask`` and ``bucket`` so every pair within ``radius`` shares a bucket.

    Members of a bucket differ only in the masked-out bits, so a bucket larger than ``max_bucket`` can be split without
    losing pairs by covering those bits again. A mask that clears ``n`` bits has buckets of at most ``2 ** n`` members.
    """
    members, masks = fingerprints.select(
        "fingerprint", lit(0).cast("bigint").alias("mask")
    ), {0}
    while masks:
        refined_masks = {mask: covering_masks(radius, mask) for mask in masks}
        mask_map = create_map(
            *(lit(part) for entry in refined_masks.items() for part in entry)
        )
        members = members.select(
            "fingerprint",
            explode(mask_map[col("mask")].cast("array<bigint>")).alias("mask"),
        )
        members = members.withColumn(
            "bucket", col("fingerprint").bitwiseAND(col("mask"))
        )
        bucket_sizes = members.groupBy("mask", "bucket").count()
        oversized = scratch.store(
            bucket_sizes.filter(col("count") > max(max_bucket, 2 << radius))
        )
        masks = {row.mask for row in oversized.select("mask").distinct().collect()}
        yield (
            lookup_join(members, oversized, "bucket", "left_anti", also_on=["mask"])
            if masks
            else members
        )
        if masks:
            members = lookup_join(
                members, oversized, "bucket", "left_semi", also_on=["mask"]
            )


def _find_spanning_edges(members: pa.Table, radius: int) -> pa.Table:
    """Compare fingerprints within each bucket and return a spanning forest of the pairs within ``radius`` bits."""
    sorted_members = members.sort_by([("mask", "ascending"), ("bucket", "ascending")])
    fingerprints, masks, buckets = columns_to_numpy(
        sorted_members, "fingerprint", "mask", "bucket"
    )
    bucket_ids = np.append(
        np.cumsum(run_start_mask(masks) | run_start_mask(buckets)), -1
    )
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    left, offset = np.arange(len(fingerprints)), 1
    while len(left := left[bucket_ids[left] == bucket_ids[left + offset]]):
        matches = left[
            np.bitwise_count(
                (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
            )
            <= radius
        ]
        roots = merge_roots(roots, node_ids[matches], node_ids[matches + offset])
        offset += 1
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"a": nodes[roots[is_non_root]], "b": nodes[is_non_root]})


def find_fingerprint_components(
    fingerprints: DataFrame, radius: int = 2, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return each ``fingerprint`` within ``radius`` bits of a different one, with its component label (``class``)."""
    with ScratchSpace() as scratch:
        distinct = scratch.store(fingerprints.select("fingerprint").distinct())
        n_groups = max(
            4 * get_shuffle_partitions(fingerprints.sparkSession),
            (distinct.count() << radius + 1) // _ROWS_PER_GROUP,
        )
        members, *refinements = _iter_bounded_buckets(
            distinct, radius, max_bucket, scratch
        )
        for refined_members in refinements:
            members = members.unionByName(refined_members)
        groups = members.withColumn(
            "group", pmod(xxhash64("mask", "bucket"), lit(n_groups))
        ).groupBy("group")
        edges = groups.applyInArrow(
            lambda rows: _find_spanning_edges(rows, radius), "a bigint, b bigint"
        )
        return connected_components(edges.distinct().withColumn("part", lit(0))).toDF(
            "fingerprint", "class"
        )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    return docs.select(
        *document_key(),
        "doc_id",
        simhash(col("text"), shingle_words).alias("fingerprint"),
    )


def _first_document_per_fingerprint(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``class`` and ``first`` document, combining duplicates map-side."""
    first_docs = fingerprints.groupBy("fingerprint").agg(
        F.min(struct(*DOC_KEY, "doc_id")).alias("first")
    )
    labelled = first_docs.join(
        find_fingerprint_components(fingerprints, radius), "fingerprint", "left"
    )
    return labelled.withColumn("class", coalesce("class", "fingerprint"))


def _select_representatives(first_docs: DataFrame) -> DataFrame:
    return first_docs.groupBy("class").agg(F.min("first").alias("leader"))


def find_near_duplicate_components(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Two documents are connected by an edge if the Hamming distance between their fingerprints is at most ``radius``.
    Null texts and texts without words share the fingerprint 0. Duplicate rows are preserved.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    """
    fingerprints = materialize(_fingerprint_documents(docs, shingle_words))
    with materialized(
        _first_document_per_fingerprint(fingerprints, radius)
    ) as first_docs:
        with_representatives = lookup_join(
            first_docs, _select_representatives(first_docs), "class"
        )
        components = materialize(
            with_representatives.select(
                "fingerprint", col("leader.doc_id").alias("component_id")
            )
        )
    rows = fingerprints.select("doc_id", "fingerprint")
    return lookup_join(rows, components, "fingerprint").select(
        *rows.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the full row with the smallest id in each component from ``find_near_duplicate_components``.

    Ties between different texts with the same id are broken by hash, and duplicate rows are reduced to one.
    """
    with materialized(_fingerprint_documents(docs, shingle_words)) as fingerprints:
        representatives = materialize(
            _select_representatives(
                _first_document_per_fingerprint(fingerprints, radius)
            ).select("leader.*")
        )
    rows = docs.select(struct("*").alias("row"), *document_key())
    deduplicated = first_per_group(
        rows, DOC_KEY, [xxhash64(col("row").withField("text", lit("")).cast("string"))]
    )
    return unpack_rows(deduplicated.join(representatives, list(DOC_KEY), "left_semi"))
