"""Round-trip tests for packing row slices into binary values."""

import pyarrow as pa
import pytest

from reelwords.llm.packed_rows import pack_slices, unpack_slices

SAMPLE_BATCH = pa.record_batch(
    {
        "word": ["skipped", "", "é\x00 中", "x" * 70_000, "end"],
        "n": [0, 2**40, -1, 0, 7],
        "neighbours": [b"skipped", b"\xff\x00", b"", b"", b"\x01"],
        "word_class": pa.array([0, 255, 1, 2, 3], pa.uint8()),
    }
)[1:]


@pytest.mark.parametrize("names", [SAMPLE_BATCH.schema.names, ["word"], ["word_class"]])
@pytest.mark.parametrize("edges", [[0, 4], [0, 1, 1, 3, 4], [0]])
def test_round_trip_preserves_rows_and_slice_boundaries(names, edges):
    batch = SAMPLE_BATCH.select(names)
    unpacked_batch, unpacked_edges = unpack_slices(
        pa.array(pack_slices(batch, edges), pa.binary()), batch.schema
    )
    assert unpacked_batch == batch[: edges[-1]] and unpacked_edges.tolist() == edges
