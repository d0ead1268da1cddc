"""Arrow text columns as flat UTF-8 bytes for numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each row starts (one more entry
    than rows). Null rows are empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    large = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if large else np.int32)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    if not len(offsets):
        return raw[:0], np.zeros(1, np.int64)
    return raw[offsets[0] : offsets[-1]], offsets.astype(np.int64) - offsets[0]


def row_ranges(offsets: np.ndarray, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``max_bytes`` each; a longer text is a
    range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(rows, max(last, first + 1))
        yield first, last
        first = last


def row_of_byte(offsets: np.ndarray) -> np.ndarray:
    """Row index of every byte."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def in_fold(id_col, modulus: int, remainder: int):
    """Whether a document is held out, by the CRC of its id as text. A row
    without an id is held out, so nothing is learnt from it."""
    from pyspark.sql import functions as F

    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % modulus == remainder, F.lit(True))
