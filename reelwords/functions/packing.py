"""Compression of large integer arrays into binary values, to avoid shuffling one row per element."""

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

_SIZE_HEADER_BYTES = 8


def compress_array(values: np.ndarray) -> bytes:
    """Compress an array with zstd, grouping bytes by significance so that unused high bytes take almost no space."""
    byte_planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.ravel()
    )
    return len(byte_planes).to_bytes(_SIZE_HEADER_BYTES, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def decompress_array(compressed: pa.Scalar, dtype: DTypeLike) -> np.ndarray:
    """Decompress an array produced by ``compress_array``."""
    data = compressed.as_buffer()
    byte_planes = pa.decompress(
        data[_SIZE_HEADER_BYTES:],
        int.from_bytes(data[:_SIZE_HEADER_BYTES].to_pybytes(), "little"),
        "zstd",
    )
    return (
        np.stack(
            np.frombuffer(byte_planes, np.uint8).reshape(np.dtype(dtype).itemsize, -1),
            axis=1,
        )
        .view(dtype)
        .ravel()
    )


def compress_deltas(values: np.ndarray) -> bytes:
    """Delta-encode an array and apply ``compress_array``. Mostly ascending values give small deltas."""
    return compress_array(np.diff(values, prepend=values.dtype.type(0)))


def decompress_deltas(compressed: pa.Scalar, dtype: DTypeLike) -> np.ndarray:
    """Decompress and delta-decode an array produced by ``compress_deltas``."""
    return decompress_array(compressed, dtype).cumsum(dtype=dtype)
