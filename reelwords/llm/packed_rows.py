"""Serialization of Arrow record batch slices to compressed blobs. Supports non-null integer, string and binary columns.

Arrow's native format uses a four-byte offset per string, and the shuffle and Parquet codecs compress lists of
distinct words poorly.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from reelwords.functions.packing import compress_array, decompress_array
from reelwords.llm.arrays import sizes_to_offsets
from reelwords.llm.frames import to_binary_column, from_binary_column

_PART_SIZE_DTYPE = np.dtype("<i8")


def _pack_parts(parts: list[np.ndarray]) -> bytes:
    sizes = np.array([len(part) for part in parts], _PART_SIZE_DTYPE)
    return compress_array(np.concatenate([sizes.view(np.uint8), *parts]))


def _unpack_parts(blob: pa.Scalar, n_parts: int) -> list[np.ndarray]:
    data = decompress_array(blob, np.uint8)
    header_size = n_parts * _PART_SIZE_DTYPE.itemsize
    offsets = accumulate(
        data[:header_size].view(_PART_SIZE_DTYPE).tolist(), initial=header_size
    )
    return [data[start:stop] for start, stop in pairwise(offsets)]


def pack_slices(batch: pa.RecordBatch, row_offsets: Sequence[int]) -> list[bytes]:
    """Compress each slice between consecutive offsets: integers and string lengths as byte planes, then string data."""
    column_planes, strings = [], []
    for column in batch.columns:
        if pa.types.is_integer(column.type):
            values = column.to_numpy()
        else:
            data, values = from_binary_column(column)
            strings.append((data, sizes_to_offsets(values)))
        column_planes.append(values.view(np.uint8).reshape(-1, values.itemsize).T)
    planes = np.vstack(column_planes)
    return [
        _pack_parts(
            [
                planes[:, start:stop].ravel(),
                *(data[offsets[start] : offsets[stop]] for data, offsets in strings),
            ]
        )
        for start, stop in pairwise(row_offsets)
    ]


def unpack_slices(
    blobs: Sequence[pa.Scalar], schema: pa.Schema
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Decode blobs from ``pack_slices`` into a single record batch and the row offsets of its slices."""
    if not len(blobs):
        return pa.RecordBatch.from_pylist([], schema), sizes_to_offsets([])
    is_integer = [pa.types.is_integer(dtype) for dtype in schema.types]
    storage_types = [
        dtype if is_int else pa.int32()
        for dtype, is_int in zip(schema.types, is_integer)
    ]
    plane_offsets = sizes_to_offsets([dtype.byte_width for dtype in storage_types])
    parts = zip(*(_unpack_parts(blob, 1 + is_integer.count(False)) for blob in blobs))
    slices = [part.reshape(plane_offsets[-1], -1) for part in next(parts)]
    planes, columns = np.hstack(slices), []
    for dtype, storage_type, (start, stop) in zip(
        schema.types, storage_types, pairwise(plane_offsets)
    ):
        buffers = [None, pa.py_buffer(np.stack(planes[start:stop], axis=1).ravel())]
        column = pa.Array.from_buffers(storage_type, planes.shape[1], buffers)
        if dtype != storage_type:
            column = to_binary_column(
                np.concatenate(next(parts)), column.to_numpy()
            ).view(dtype)
        columns.append(column)
    return pa.record_batch(columns, schema=schema), sizes_to_offsets(
        [slice_planes.shape[1] for slice_planes in slices]
    )
