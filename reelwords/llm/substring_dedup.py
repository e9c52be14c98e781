"""Exact substring deduplication using suffix arrays built by bucket-pointer refinement.

A *window* is the first ``min_bytes`` bytes of a suffix, and its *anchor* is its minimizer: the smallest hash of
the n-grams it contains. Equal windows have equal anchors, so the corpus's suffix array splits into independent
partitions by anchor. Adjacent windows usually share an anchor and are shuffled together as one text *segment*.

A partition with a single suffix has no duplicates, and identical segments are sorted only once. The remaining
partitions are sorted in bounded-size tasks by bucket-pointer refinement (Schürmann and Stoye, "An incomplex
algorithm for fast suffix array construction", 2007). Oversized partitions are split again using longer n-grams.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from reelwords.llm.arrays import (
    ngram_hashes,
    sizes_to_offsets,
    run_start_mask,
    find_true_runs,
    expand_segments,
)
from reelwords.llm.frames import (
    CHUNK_BYTES,
    DOC_KEY,
    document_key,
    map_chunks,
    text_or_empty,
    unpack_rows,
    join_on_document_key,
)
from reelwords.scaling import lookup_join, get_shuffle_partitions
from reelwords.sources.folders import ScratchSpace, materialize

MAX_SEGMENTS_PER_PARTITION = 4_096

_QGRAM_BYTES = 8
_SORT_BATCH_BYTES = 1 << 18
_SEGMENT_KEY = ("anchor", "digest")


def sort_suffixes(data: bytes, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the zero-padded suffixes of ``data`` by their first ``depth`` bytes; return them and their bucket pointers.

    A suffix's bucket pointer is the suffix array index where its group of equal suffixes starts. The initial buckets
    are by q-gram. Each pass sorts the unresolved buckets by the pointers of the suffixes a fixed offset ahead and
    updates the pointers in place, so the next pass can compare prefixes twice as long.
    """
    sorted_depth = min(_QGRAM_BYTES, depth)
    padded = data + bytes(depth + _QGRAM_BYTES)
    qgrams = np.ndarray(len(data) + 1, ">u8", padded, strides=1).astype(np.uint64)
    suffixes = np.arange(len(qgrams))
    pointers = np.zeros(len(padded), np.int64)
    indices = suffixes.copy()
    keys = qgrams >> 8 * (_QGRAM_BYTES - sorted_depth)
    while True:
        order = np.argsort(keys, kind="stable" if sorted_depth > _QGRAM_BYTES else None)
        suffixes[indices] = active_suffixes = suffixes[indices[order]]
        is_bucket_start = run_start_mask(keys[order])
        pointers[active_suffixes] = np.maximum.accumulate(indices * is_bucket_start)
        is_unresolved = ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        if sorted_depth == depth or not is_unresolved.any():
            return suffixes[suffixes < len(data)], pointers[: len(data)]
        indices = indices[is_unresolved]
        active_suffixes = active_suffixes[is_unresolved]
        step = min(sorted_depth, depth - sorted_depth)
        keys = pointers[active_suffixes] << 32 | pointers[active_suffixes + step]
        sorted_depth += step


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _iter_anchor_changes(
    data: bytes, min_bytes: int, ngram_bytes: int
) -> Iterator[np.ndarray]:
    """Yield a 2 x n array per chunk: the window offsets where the anchor position changes, and the anchors there."""
    yield np.empty((2, 0), np.int64)
    for start in range(0, len(data) - min_bytes + 1, CHUNK_BYTES):
        chunk = np.frombuffer(
            data[start : start + CHUNK_BYTES + min_bytes - 1], np.uint8
        )
        hashes = ngram_hashes(chunk, ngram_bytes).view(np.int64)
        anchors = _sliding_minimum(hashes, min_bytes - ngram_bytes + 1)
        change_offsets = np.flatnonzero(
            run_start_mask(anchors) | np.roll(hashes[: len(anchors)] == anchors, 1)
        )
        yield np.stack([start + change_offsets, anchors[change_offsets]])


def _split_into_segments(
    batch: pa.RecordBatch, min_bytes: int, ngram_bytes: int
) -> dict:
    """Split each text into segments of at most ``min_bytes`` consecutive windows that share an anchor.

    ``recurs`` flags segments whose anchor occurs more than once, as these may contain duplicate windows internally.
    """
    texts = batch["text"].to_pylist()
    data = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    change_offsets, anchors = np.hstack(
        list(_iter_anchor_changes(data, min_bytes, ngram_bytes))
    )
    is_new_anchor = run_start_mask(anchors)
    starts = np.union1d(
        change_offsets[is_new_anchor], offsets[:-1][np.diff(offsets) >= min_bytes]
    )
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    lengths = np.maximum(
        np.minimum(
            np.append(starts[1:], len(data)), offsets[doc_idx + 1] - min_bytes + 1
        )
        - starts,
        0,
    )
    # Long runs of the same anchor only occur in periodic text.
    run_idx, split_idx = expand_segments(-(-lengths // min_bytes))
    starts, doc_idx = starts[run_idx] + split_idx * min_bytes, doc_idx[run_idx]
    n_windows = np.minimum(lengths[run_idx] - split_idx * min_bytes, min_bytes)
    bounds = zip(starts.tolist(), (starts + n_windows + min_bytes - 1).tolist())
    recurrences = np.searchsorted(
        change_offsets[~is_new_anchor], [starts + 1, starts + n_windows]
    )
    digests = np.array(
        [xxhash.xxh3_64_intdigest(data[start:end]) for start, end in bounds], np.uint64
    )
    return {
        **{name: batch[name].take(doc_idx) for name in DOC_KEY},
        "start": (starts - offsets[doc_idx]).astype(np.int32),
        "n_windows": n_windows.astype(np.int32),
        "anchor": anchors[np.searchsorted(change_offsets, starts, "right") - 1],
        "digest": digests.view(np.int64),
        "recurs": recurrences[0] < recurrences[1],
    }


def _find_repeated_anchors(segments: DataFrame) -> DataFrame:
    """Return the anchors that occur in multiple segments or repeat within one, with their segment ``count``."""
    anchor_counts = segments.groupBy("anchor").agg(
        count("*").alias("count"), F.max("recurs").alias("recurs")
    )
    return anchor_counts.filter("count > 1 or recurs").drop("recurs")


def _find_candidate_segments(
    texts: DataFrame, min_bytes: int, ngram_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the segments whose anchor is repeated, either in another segment or within the same one."""
    schema = "id bigint, variant bigint, start int, n_windows int, anchor bigint, digest bigint, recurs boolean"
    segments = scratch.store(
        map_chunks(
            texts,
            lambda batch: _split_into_segments(batch, min_bytes, ngram_bytes),
            schema,
        )
    )
    anchors = scratch.store(_find_repeated_anchors(segments).select("anchor"))
    candidates = scratch.store(lookup_join(segments, anchors, "anchor", "left_semi"))
    scratch.release(segments, anchors)
    return candidates


def _extract_segments(batch: pa.RecordBatch, min_bytes: int) -> dict:
    """Extract the bytes of the segments listed in each row's ``wanted`` column."""
    texts = batch["text"].to_pylist()
    requested = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
    doc_indices = expand_segments(batch["wanted"].value_lengths().to_numpy())[
        0
    ].tolist()
    locations = zip(
        doc_indices, requested["start"].to_pylist(), requested["n_windows"].to_pylist()
    )
    segments = [
        texts[doc_idx][start : start + n_windows + min_bytes - 1]
        for doc_idx, start, n_windows in locations
    ]
    return {
        **{name: requested[name] for name in (*_SEGMENT_KEY, "crowded")},
        "text": pa.array(segments, pa.binary()),
    }


def _find_repeats_in_partition(segments: pa.Table, min_bytes: int) -> pa.Table:
    """Find runs of duplicate windows in the segments by comparing adjacent suffix array entries."""
    texts = segments["text"].to_pylist()
    sizes = np.array([len(text) for text in texts])
    segment_idx, offsets = expand_segments(sizes + 1)
    suffixes, pointers = sort_suffixes(b"\0".join([*texts, b""]), min_bytes)
    windows = suffixes[(offsets + min_bytes <= sizes[segment_idx])[suffixes]]
    ties = np.flatnonzero(~run_start_mask(pointers[windows]))
    is_repeated = np.zeros(len(segment_idx), bool)
    is_repeated[windows[ties]] = is_repeated[windows[ties - 1]] = True
    starts, ends = find_true_runs(is_repeated)
    runs = {
        "offset": offsets[starts].astype(np.int32),
        "n_windows": (ends - starts).astype(np.int32),
    }
    return pa.table(
        {
            **{name: segments[name].take(segment_idx[starts]) for name in _SEGMENT_KEY},
            **runs,
        }
    )


def _find_repeated_windows(
    texts: DataFrame,
    min_bytes: int,
    ngram_lengths: Sequence[int],
    max_segments: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find runs of duplicate windows, as ``start`` and ``n_windows``, in binary texts keyed by ``DOC_KEY``."""
    ngram_bytes, *remaining_lengths = ngram_lengths
    candidates = _find_candidate_segments(texts, min_bytes, ngram_bytes, scratch)
    first_occurrence = F.min(struct(*DOC_KEY, "start", "n_windows")).alias("example")
    deduped = candidates.groupBy(*_SEGMENT_KEY).agg(
        count("*").alias("copies"), F.max("recurs").alias("recurs"), first_occurrence
    )
    deduped = scratch.store(
        deduped.select(*_SEGMENT_KEY, "copies", "recurs", "example.*")
    )
    repeats = deduped.filter("copies > 1").select(
        *_SEGMENT_KEY, lit(0).alias("offset"), "n_windows"
    )

    needs_split = (col("count") > max_segments) & lit(bool(remaining_lengths))
    segments_to_compare = lookup_join(
        deduped, _find_repeated_anchors(deduped), "anchor"
    )
    segment_list = collect_list(
        struct(*_SEGMENT_KEY, needs_split.alias("crowded"), "start", "n_windows")
    ).alias("wanted")
    texts_with_segments = texts.join(
        segments_to_compare.groupBy(*DOC_KEY).agg(segment_list), list(DOC_KEY)
    )
    schema = "anchor bigint, digest bigint, crowded boolean, text binary"
    segments = scratch.store(
        map_chunks(
            texts_with_segments,
            lambda batch: _extract_segments(batch, min_bytes),
            schema,
        ).distinct()
    )

    n_bytes = dict(segments.groupBy("crowded").agg(F.sum(length("text"))).collect())
    if False in n_bytes:
        n_groups = max(
            4 * get_shuffle_partitions(texts.sparkSession),
            n_bytes[False] // _SORT_BATCH_BYTES,
        )
        groups = (
            segments.filter("not crowded")
            .withColumn("group", pmod("anchor", lit(n_groups)))
            .groupBy("group")
        )
        repeats = repeats.unionByName(
            groups.applyInArrow(
                lambda group: _find_repeats_in_partition(group, min_bytes),
                repeats.schema,
            )
        )
    if True in n_bytes:
        skewed_segments = (
            segments.filter("crowded")
            .select(*_SEGMENT_KEY, "text")
            .toDF(*DOC_KEY, "text")
        )
        skewed_repeats = _find_repeated_windows(
            skewed_segments, min_bytes, remaining_lengths, max_segments, scratch
        )
        repeats = repeats.unionByName(skewed_repeats.toDF(*repeats.columns))
    occurrences = lookup_join(
        candidates.drop("n_windows"),
        scratch.store(repeats),
        "digest",
        also_on=["anchor"],
    )
    return occurrences.select(
        *DOC_KEY, (col("start") + col("offset")).alias("start"), "n_windows"
    )


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 200,
    max_segments: int = MAX_SEGMENTS_PER_PARTITION,
) -> DataFrame:
    """Return the ``DOC_KEY`` of each document with repeated substrings, and their merged byte ranges as ``spans``."""
    texts = docs.select(*document_key(), text_or_empty().cast("binary").alias("text"))
    ngram_lengths = sorted({math.ceil(min_bytes * fifths / 5) for fifths in (1, 4, 5)})
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with ScratchSpace() as scratch:
        runs = _find_repeated_windows(
            texts, min_bytes, ngram_lengths, max_segments, scratch
        )
        runs = runs.withColumn("end", col("start") + col("n_windows") + (min_bytes - 1))
        with_span_ids = runs.withColumn("gap", col("start") > prev_max_end).withColumn(
            "span", count_if("gap").over(doc_window)
        )
        spans = with_span_ids.groupBy(*DOC_KEY, "span").agg(
            F.min("start").alias("start"), F.max("end").alias("end")
        )
        sorted_spans = sort_array(collect_list(struct("start", "end")))
        return materialize(spans.groupBy(*DOC_KEY).agg(sorted_spans.alias("spans")))


def _remove_spans(
    concat_fn: Callable[[list[bytes]], bytes | str], return_type: str
) -> Column:
    """Remove ``spans`` from a packed row's text and concatenate the remaining parts with ``concat_fn``."""

    @arrow_udf(return_type)
    def strip_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        cleaned_texts = []
        for text, spans in zip(texts.to_pylist(), span_lists.to_pylist()):
            bounds = [
                0,
                *(bound for span in spans or () for bound in span.values()),
                None,
            ]
            cleaned_texts.append(
                concat_fn(
                    [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
                )
                if spans
                else None
            )
        return pa.array(cleaned_texts, pa.type_for_alias(return_type))

    affected_text = when(col("spans").isNotNull(), col("row.text").cast("binary"))
    return coalesce(
        strip_spans(affected_text, "spans"), text_or_empty("row.text").cast(return_type)
    )


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    max_segments: int = MAX_SEGMENTS_PER_PARTITION,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one text. Matches never cross document
    boundaries. Duplicate rows count as copies of each other, and null text is treated as empty. Every row is
    returned with its original columns plus:

    * ``removed_spans``: the merged removed byte ranges, each with a zero-based ``start`` and an exclusive ``end``;
    * ``kept_bytes``: exactly the remaining bytes;
    * ``kept_text``: the remaining bytes as text, dropping any character split by a span boundary.
    """
    return unpack_rows(
        join_on_document_key(docs, find_repeated_spans(docs, min_bytes, max_segments)),
        removed_spans=coalesce("spans", array()),
        kept_bytes=_remove_spans(b"".join, "binary"),
        kept_text=_remove_spans(
            lambda parts: "".join(part.decode(errors="ignore") for part in parts),
            "string",
        ),
    )
