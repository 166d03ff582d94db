"""Whole-batch text handling: words and hashes of an Arrow string column without a loop over its words.

A batch is cut into chunks of whole texts; each chunk is one byte array with the texts' offsets, on
which numpy finds and hashes all words at once. Memory follows the chunk size, or the longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 << 20

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Continuation bytes of UTF-8 carry no code point of their own.
STARTS_CHAR = (np.arange(256) & 0xC0) != 0x80

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one UTF-8 byte array and their len+1 offsets in it; a null text is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) of runs of whole texts of about ``size`` bytes; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, at = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
            yield (batch.slice(first, last - first), data[at[first]:at[last]], at[first:last + 1] - at[first])
            first = last


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(n, base, np.uint64)
        factors[:1] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


def span_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64-bit hashes of the runs that begin at ``starts`` and end where the next begins.

    Zero values don't count, so separators at a run's end leave its hash alone.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = _powers(1 << max(21, int(len(values)).bit_length()))
    h = np.add.reduceat(values * power[:len(values)], starts) * inverse[starts]
    return mix(h)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def starts_of(inside: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions at which a run of ``inside`` begins; no run crosses into the next text."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    return np.flatnonzero(begins)


def owners(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The number of the text that each byte position lies in."""
    return np.searchsorted(offsets[1:], positions, "right")


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(number of the text, hash) of each word, in order; ``lower`` folds the letters A to Z first."""
    inside = ~IS_SPACE[data]
    values = np.where(inside, (LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1), np.uint64(0))
    starts = starts_of(inside, offsets)
    return owners(starts, offsets), span_hashes(values, starts)


def sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, the sum of a value of each byte."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def add_columns(docs: DataFrame, columns: list[str], added: str,
                compute: Callable[[pa.Array, np.ndarray, np.ndarray], list[pa.Array]]) -> DataFrame:
    """``columns`` of ``docs`` and the columns ``added`` (as DDL), which ``compute`` returns for each chunk.

    ``compute`` gets the chunk's texts, their bytes and their offsets. Of a name in both, the added one stays.
    """
    new = StructType.fromDDL(added)
    columns = [c for c in columns if c not in new.names]
    rows = docs.select(*(docs[f"`{c}`"] for c in dict.fromkeys([*columns, "text"])))
    schema = StructType([*(rows.schema[c] for c in columns), *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, at in chunks(batches):
            kept = [part.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, *compute(part.column("text"), data, at)], schema.names)

    return rows.mapInArrow(run, schema)
