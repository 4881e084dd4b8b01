"""Texts of Arrow batches as flat UTF-8 byte arrays, for code that works on all of them at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes; one longer text makes a slice of its own.
SLICE_BYTES = 4 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each starts (one more entry than texts); null is empty."""
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    texts = texts.cast(pa.large_binary())
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[starts[0] : starts[-1]]
    return data, starts - starts[0]


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch in slices of bounded size: the rows, their bytes, and the texts' starts in them."""
    for batch in batches:
        data, starts = utf8_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(starts, starts[first] + slice_bytes, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield (
                batch.slice(first, last - first),
                data[starts[first] : starts[last]],
                starts[first : last + 1] - starts[first],
            )
            first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(_MULTIPLIER)
    return values ^ (values >> np.uint64(32))


def window_hashes(data: np.ndarray, length: int, multiplier: int = _MULTIPLIER) -> np.ndarray:
    """A 64-bit polynomial hash of the `length` bytes from each position on, built by doubling."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    power, width = _BYTE_CODES[data], 1
    total, done = None, 0
    while True:
        if length & width:
            piece = power[done:]
            if total is None:
                total = piece.copy()
            else:
                total = total[: len(piece)] * np.uint64(pow(multiplier, width, 1 << 64)) + piece[: len(total)]
            done += width
        if done == length:
            return total[: len(data) - length + 1]
        power = power[:-width] * np.uint64(pow(multiplier, width, 1 << 64)) + power[width:]
        width *= 2
