"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from reelwords.llm.arrays import sizes_to_offsets, batch_slices

# Kernels allocate several 8-byte values per byte of text, so input is chunked to bound memory usage.
CHUNK_BYTES = 1 << 18

# Join and sort key for documents: the id, followed by a hash of the text.
DOC_KEY = ("id", "variant")

_MAX_ID = 2**63 - 1
# Added to the size of every text, including empty ones, because kernels also allocate memory per row.
_ROW_OVERHEAD_BYTES = 64


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit(""))


def document_key() -> list[Column]:
    """Return the ``DOC_KEY`` column expressions, which are never null."""
    return [
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID)).alias("id"),
        xxhash64(text_or_empty(), isnull("doc_id")).alias("variant"),
    ]


def join_on_document_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Pack each row of ``docs`` into a ``row`` struct and join it to ``results`` on ``DOC_KEY``."""
    return docs.select(struct("*").alias("row"), *document_key()).join(
        results, list(DOC_KEY), how
    )


def unpack_rows(packed: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, then add ``results``, replacing any columns with the same name.

    Packing prevents name collisions between the caller's columns and an operator's internal columns.
    """
    field_names = packed.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in field_names}
    return packed.select(
        *(
            columns | {name: value.alias(name) for name, value in results.items()}
        ).values()
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``docs`` as a top-level column."""
    packed = docs.select(struct("*").alias("row"), struct_col.alias("result"))
    return unpack_rows(
        packed,
        **{name: col("result")[name] for name in packed.schema["result"].dataType.names}
    )


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split ``texts``, which must not contain nulls, into slices of about ``chunk_bytes`` bytes."""
    return batch_slices(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, chunk_bytes
    )


def make_text_udf(
    func: Callable[[list[str]], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to bounded chunks of whole texts, treating nulls as empty strings."""

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk].to_pylist()) for chunk in chunk_texts(texts)]
        )

    return lambda text: text_udf(coalesce(text, lit("")))


def make_text_array_udf(
    func: Callable[[list[str]], list[list[tuple]]], schema: str
) -> Callable[[Column], Column]:
    """Wrap ``func`` with ``make_text_udf`` to return an array of structs per text, each with the given ``schema``."""
    return_type = ArrayType(StructType.fromDDL(schema))
    arrow_type = to_arrow_type(return_type)
    return make_text_udf(
        lambda texts: pa.array(func(texts), arrow_type), return_type.simpleString()
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each bounded chunk of rows to output columns with ``func``. The ``text`` column must not contain nulls."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"], chunk_bytes):
                yield pa.record_batch(func(batch[chunk]))

    return df.mapInArrow(process_batches, schema)


def columns_to_numpy(rows: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named Arrow columns, which must not contain nulls, to NumPy arrays."""
    return [np.asarray(rows[name]) for name in names]


def to_binary_column(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow binary column by splitting a byte array into consecutive segments of the given sizes."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def from_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary column's concatenated bytes and per-row sizes. Inverse of ``to_binary_column``."""
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(column)], column.cast(pa.binary())), b""
    )
    return (
        np.frombuffer(concatenated[0].as_buffer(), np.uint8),
        pc.binary_length(column).to_numpy(),
    )


def iter_row_blocks(
    df: DataFrame, block_size: int, size_func: Callable[[Row], int]
) -> Iterator[list[Row]]:
    """Stream rows to the driver in blocks, ending each block once its ``size_func`` total reaches ``block_size``.

    Always yields at least one block, which is empty if ``df`` is empty.
    """
    block, total_size = [], 0
    for row in df.toLocalIterator():
        if total_size >= block_size:
            yield block
            block, total_size = [], 0
        block.append(row)
        total_size += size_func(row)
    yield block


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    stripe: Column,
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
    tied_as: str | None = None,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over a group's preceding rows, ordered by ``stripe`` and ``order_cols``.

    ``stripe`` splits each group into ordered sub-partitions. Each is summed independently and offset by the totals
    of the preceding stripes, so a skewed group is never sorted in a single task. ``group_cols`` must not contain
    nulls. By default, tied rows accumulate one after another. If ``tied_as`` is set, tied rows share the same
    prefix sum and their total is added as a column with that name.
    """
    striped = df.withColumn("_stripe", stripe)
    partition_cols = [*group_cols, "_stripe"]
    totals = striped.groupBy(*partition_cols).agg(F.sum(value).alias("_total"))
    stripe_offset = F.sum("_total").over(
        Window.partitionBy(*group_cols).orderBy("_stripe")
    ) - col("_total")
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    between = window.rangeBetween if tied_as else window.rowsBetween
    current_value = F.sum(value).over(between(0, 0)) if tied_as else value
    columns = {
        output_col: col(output_col)
        + F.sum(value).over(between(Window.unboundedPreceding, 0))
        - current_value
    }
    with_offsets = striped.join(
        totals.select(*partition_cols, stripe_offset.alias(output_col)), partition_cols
    )
    return with_offsets.withColumns(
        columns | ({tied_as: current_value} if tied_as else {})
    ).drop("_stripe")
