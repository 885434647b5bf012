"""Whole texts as arrays of bytes and words, for functions that run on Arrow batches.

Texts of a batch are handled in slices of at most ``SLICE_BYTES`` (one text at
least), so that temporary arrays stay small whatever the batch holds.  Null texts
are empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 2 << 20
PADDING = 8  # readable bytes behind the last text, for eight-byte loads

#: True for the bytes that part words: ASCII white space.
WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: True for the ASCII bytes that are neither letter nor digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, bounds) of consecutive rows; row i's bytes are bounds[i]:bounds[i + 1]."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + max_bytes, "right")) - 1)
        own = np.zeros(bounds[end] - bounds[first] + PADDING, np.uint8)
        own[:-PADDING] = raw[bounds[first] : bounds[end]]
        yield first, end, own, bounds[first : end + 1] - bounds[first]
        first = end


def find_words(text: np.ndarray, bounds: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first word of each row and the number of words) of the runs of bytes that ``parts`` leaves."""
    inside = ~parts[text[:-PADDING]]
    starts, lasts = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    lasts[:-1] &= ~inside[1:]
    filled = bounds[:-1] < bounds[1:]
    edges = bounds[:-1][filled]
    starts[edges] = inside[edges]
    edges = bounds[1:][filled] - 1
    lasts[edges] = inside[edges]
    found = np.flatnonzero(starts)
    return found, np.flatnonzero(lasts) + 1, np.searchsorted(found, bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a one-to-one mapping), as unsigned integers."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def hash_ranges(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each byte range, the same wherever the bytes stand."""
    loads = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    sizes = ends - starts
    out = mix(sizes.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    rows, at = np.arange(len(starts)), starts
    left = sizes
    while len(rows):
        kept = np.minimum(left, 8).astype(np.uint64)
        piece = loads[at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - kept * np.uint64(8)))
        out[rows] = mix(out[rows] + piece * np.uint64(0xD6E8FEB86659FD93))
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return out


def add_columns(
    df: DataFrame, fields: list[StructField], compute: Callable[[pa.RecordBatch], list[pa.Array]], keep: list[str] | None = None
) -> DataFrame:
    """``df`` (or its columns ``keep``) with columns that ``compute`` derives from each Arrow batch.

    A new column replaces one of its name, in upper or lower case.
    """
    new = {f.name.lower() for f in fields}
    names = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    schema = StructType([*(df.schema[c] for c in names), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [*(batch.column(batch.schema.get_field_index(c)) for c in names), *compute(batch)]
            yield pa.RecordBatch.from_arrays(columns, [*names, *(f.name for f in fields)])

    return df.mapInArrow(run, schema)
