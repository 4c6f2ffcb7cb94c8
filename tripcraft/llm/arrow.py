"""Arrow columns as numpy arrays, and back."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the place where each begins (plus the end).

    A null text has no bytes.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, places, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    places = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[places[0] : places[-1]], places - places[0]


def texts(column: pa.Array) -> list[str]:
    """Python strings; null becomes the empty text."""
    return [text or "" for text in column.to_pylist()]
