"""Vectorised word scanning of text columns inside Arrow batches.

Operators that look at every word of a corpus share this module. It works on the UTF-8 bytes
of many rows at once: words and their 64-bit hashes come out as NumPy arrays, so the cost per
word is a few array operations instead of a Python call. Rows are handled in slices of a few
hundred kilobytes, which bounds the memory of a task however long the texts are in sum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20
HASH_BYTES = 1 << 17

_codes = np.arange(256, dtype=np.uint8)
LOWER = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint8)
# Words end at ASCII white space: space and tab to carriage return.
NOT_SPACE = ~((_codes == 0x20) | ((_codes >= 0x09) & (_codes <= 0x0D)))
# Words of lower-cased text made of ASCII digits, letters and anything beyond ASCII.
ALPHANUMERIC = (((_codes >= 0x30) & (_codes <= 0x39)) | ((_codes >= 0x61) & (_codes <= 0x7A))
                | (_codes >= 0x80))
# Bytes that start a code point.
CODE_POINT = (_codes & 0xC0) != 0x80

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
GRAM_CODES = np.random.default_rng(20240301).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    values = np.full(count, base, np.uint64)
    values[0] = 1
    return np.cumprod(values)


_tables = {"n": 0}


def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for positions up to ``count``."""
    if _tables["n"] <= count:
        size = max(HASH_BYTES, count) + 1
        _tables.update(n=size, up=_powers(_BASE, size), down=_powers(pow(_BASE, -1, 1 << 64), size))
    return _tables["up"][:count], _tables["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can index a table."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``data[start:end]``; spans are in order and disjoint.

    Prefix sums of a polynomial hash give every span with two lookups. Equal bytes have equal
    hashes wherever they stand.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, base + HASH_BYTES, "right")))
        block = data[base:int(ends[j - 1])]
        up, down = _power_tables(len(block))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[block] * up, out=sums[1:])
        first = starts[i:j] - base
        out[i:j] = (sums[ends[i:j] - base] - sums[first]) * down[first]
        i = j
    return mix(out)


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into them) for slices of whole rows; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1]
    data = (np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] is not None
            else np.zeros(0, np.uint8))
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1)
        j = min(j, len(column))
        yield i, data[offsets[i]:offsets[j]], offsets[i:j + 1].astype(np.int64) - int(offsets[i])
        i = j


def spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray):
    """Runs of bytes for which ``inside`` holds, cut at row borders.

    Returns their starts, their ends and, for each row, the index of its first run (one more
    entry closes the last row).
    """
    mask = inside[data]
    first, last = mask.copy(), mask.copy()
    first[1:] &= ~mask[:-1]
    last[:-1] &= ~mask[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = mask[cuts]
    last[cuts - 1] = mask[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def row_of(bounds: np.ndarray) -> np.ndarray:
    """The row of each item, from the first item of each row."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive word hashes, row borders ignored."""
    count = max(0, len(words) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total += words[k:k + count] * GRAM_CODES[k]
    return mix(total)


def grams_of_rows(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``n``-word sequences inside each row, and the rows' bounds in them.

    A row with fewer words, but not none, has its whole sequence as its only one.
    """
    counts = np.diff(bounds)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(sizes)])
    rows = np.repeat(np.arange(len(counts)), sizes)
    at = np.arange(out_bounds[-1]) - out_bounds[rows] + bounds[rows]
    full = counts[rows] >= n
    out = np.empty(len(at), np.uint64)
    out[full] = gram_hashes(words, n)[at[full]]
    for k in np.flatnonzero(~full):
        i = rows[k]
        short = words[bounds[i]:bounds[i + 1]]
        out[k] = mix((short * GRAM_CODES[:len(short)]).sum(keepdims=True) + np.uint64(len(short)))[0]
    return out, out_bounds


def map_text(df: DataFrame, text: str, keep: list[str], fields: list[T.StructField],
             measure: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``keep`` columns of ``df`` with new columns that ``measure`` derives from the text.

    ``measure`` gets the text column of one Arrow batch and returns one array for each field.
    Only the named columns are read from the source.
    """
    schema = T.StructType([df.schema[k] for k in keep] + fields)
    names = schema.fieldNames()

    def run(batches):
        for batch in batches:
            kept = [batch.column(i) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays(kept + measure(batch.column(len(keep))), names)

    return df.select(*keep, df[text].alias("__text")).mapInArrow(run, schema)


def filter_text(df: DataFrame, text: str, accept: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``df`` whose text ``accept`` approves, with all their columns."""
    at = df.columns.index(text)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(accept(batch.column(at)), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column of ``values`` cut at ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))
