"""Arrow text columns as flat byte arrays, for vectorised work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at once: the arrays derived from them stay small enough for
#: the processor's caches.
SLICE_BYTES = 256 << 10

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def utf8_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows back to back, and the n + 1 row boundaries.

    A null row is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = column.cast(pa.large_string())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[wide.offset:wide.offset + len(wide) + 1]
    if data is None:
        return np.empty(0, np.uint8), np.zeros(len(wide) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all words back to back, where each begins (and the last ends), and the n + 1 row boundaries.

    Words are runs of anything but ASCII white space.  Row boundaries count words."""
    data, bounds = utf8_view(texts)
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[first] = inside[first]
    visible = data[inside]
    return visible, np.append(np.flatnonzero(starts[inside]), len(visible)), np.searchsorted(np.flatnonzero(starts), bounds)


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``size`` text bytes each.

    A row longer than that forms a slice of its own."""
    _, bounds = utf8_view(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(bounds, bounds[start] + size, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end
