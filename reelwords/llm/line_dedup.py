"""Corpus-wide deduplication of runs of consecutive lines, using a suffix array over line ids."""

from collections.abc import Iterable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    posexplode,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from reelwords.llm.frames import (
    DOC_KEY,
    document_key,
    text_or_empty,
    with_exclusive_prefix_sum,
    unpack_rows,
    join_on_document_key,
)
from reelwords.llm.suffix_array import MAX_BLOCK_SUFFIXES, find_earlier_matches
from reelwords.llm.words import WORD_RE
from reelwords.scaling import lookup_join
from reelwords.sources.folders import ScratchSpace, materialize

_RUNS_TYPE = pa.list_(pa.struct({"first_line": pa.int32(), "n_lines": pa.int32()}))
_EDIT_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "removed_runs": _RUNS_TYPE, "n_removed": pa.int32()}
)


def _assign_duplicate_line_ids(
    unique_docs: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``DOC_KEY``, ``pos`` and id (``symbol``) of duplicate lines; unique lines cannot be in a duplicate run."""
    lines = unique_docs.select(*DOC_KEY, posexplode("lines")).select(
        *DOC_KEY, "pos", "col.*"
    )
    duplicates = scratch.store(lines.groupBy("high", "low").count().where("count > 1"))
    line_ids = with_exclusive_prefix_sum(
        duplicates, [], shiftright("high", 52), ["high", "low"], col("count"), "symbol"
    )
    return scratch.store(
        lookup_join(lines, line_ids, "high", also_on=["low"]).select(
            *DOC_KEY, "pos", "symbol"
        )
    )


def find_duplicate_line_runs(
    docs: DataFrame, min_lines: int = 1, max_block_size: int = MAX_BLOCK_SUFFIXES
) -> DataFrame:
    """Return ``DOC_KEY`` and ``runs`` for each document with runs of lines that also start earlier in the corpus.

    Lines are compared by 128-bit hash. An exact duplicate of an earlier text is treated as one run and skips the suffix
    sort, so the number of prefix-doubling passes depends only on the longest match between distinct texts.
    """
    line_hashes = transform(
        split(text_or_empty(), "\n"),
        lambda line: struct(
            xxhash64(line).alias("high"), xxhash64(lit(1), line).alias("low")
        ),
    )
    with ScratchSpace() as scratch:
        hashed_docs = scratch.store(
            docs.where("text != ''").select(*document_key(), line_hashes.alias("lines"))
        )
        unique_docs = scratch.store(
            hashed_docs.groupBy("variant", "lines").agg(F.min("id").alias("id"))
        )
        full_runs = hashed_docs.select(
            *DOC_KEY, lit(0).alias("pos"), size("lines").alias("run")
        )
        partial_runs = find_earlier_matches(
            _assign_duplicate_line_ids(unique_docs, scratch), scratch, max_block_size
        )
        runs = (
            full_runs.join(unique_docs, list(DOC_KEY), "left_anti")
            .unionByName(partial_runs)
            .where(col("run") >= min_lines)
        )
        return materialize(
            runs.groupBy(*DOC_KEY).agg(collect_set(struct("pos", "run")).alias("runs"))
        )


def _delete_runs(
    text: str, runs: Iterable[dict], min_chars: int
) -> tuple[str, list[tuple[int, int]], int]:
    """Delete maximal runs that contain a word and have at least ``min_chars`` characters.

    Return the remaining text, the removed runs and the number of lines removed.
    """
    lines = text.split("\n")
    chars_before = list(accumulate((len(line.strip()) for line in lines), initial=0))
    word_lines_before = list(
        accumulate((WORD_RE.search(line) is not None for line in lines), initial=0)
    )
    retained_lines, removed_runs, last_end = [], [], 0
    for run in sorted(runs, key=lambda run: (run["pos"], -run["run"])):
        start, end = run["pos"], run["pos"] + run["run"]
        has_word = word_lines_before[end] > word_lines_before[start]
        if (
            end > last_end
            and has_word
            and chars_before[end] - chars_before[start] >= min_chars
        ):
            retained_lines += lines[last_end:start]
            removed_runs.append((start, end - start))
            last_end = end
    retained_lines += lines[last_end:]
    return "\n".join(retained_lines), removed_runs, len(lines) - len(retained_lines)


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 1,
    min_chars: int = 0,
    max_block_size: int = MAX_BLOCK_SUFFIXES,
) -> DataFrame:
    """Remove maximal duplicate runs of lines, keeping the first occurrence by ``doc_id`` and line number.

    A run must contain a letter or digit, so a blank line or lone brace is only removed as part of a run that does.
    There is no minimum length by default; set ``min_lines`` or ``min_chars`` (excluding each line's leading and trailing
    whitespace) to require one. Lines are split on line feeds and must match exactly. Runs are detected on the original
    input.

    All input rows and columns are preserved. ``text`` holds the remaining text: empty if all of it was removed, and
    null if it was null. ``removed_runs`` lists each run's zero-based ``first_line`` and ``n_lines``, and
    ``n_removed_lines`` counts the removed lines. Rows with the same id and text are treated as one document, not as
    duplicates of each other. Different texts with the same id are ordered by hash, and null ids sort last.
    """

    @arrow_udf(from_arrow_type(_EDIT_RESULT_TYPE))
    def delete_runs_udf(texts: pa.Array, run_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), run_lists.to_pylist())
        return pa.array(
            [
                _delete_runs(text, runs, min_chars) if runs else (None, [], 0)
                for text, runs in pairs
            ],
            _EDIT_RESULT_TYPE,
        )

    docs_with_runs = join_on_document_key(
        docs, find_duplicate_line_runs(docs, min_lines, max_block_size)
    )
    return unpack_rows(
        docs_with_runs.withColumn(
            "edit",
            delete_runs_udf(when(col("runs").isNotNull(), col("row.text")), "runs"),
        ),
        text=coalesce("edit.text", "row.text"),
        removed_runs=col("edit.removed_runs"),
        n_removed_lines=col("edit.n_removed"),
    )
