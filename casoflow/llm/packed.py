"""Arrays packed into single binary values, so that millions of numbers travel as one row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_OPTIONS = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))


def pack(**columns: np.ndarray | pa.Array) -> bytes:
    """Columns of equal length as one compressed value."""
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=_OPTIONS) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(value: bytes) -> pa.RecordBatch:
    """What pack() was given."""
    return pa.ipc.open_stream(value).read_next_batch()


def parts(groups: np.ndarray, count: int) -> list[np.ndarray]:
    """For each group from 0 to count - 1 the places where it stands in `groups`, in order."""
    order = np.argsort(groups, kind="stable")
    return np.split(order, np.searchsorted(groups[order], np.arange(1, count)))
