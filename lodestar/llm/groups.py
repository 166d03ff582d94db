"""Groups of rows inside Arrow tasks: whole groups of bounded size, taken together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """(rows, number of each row's group) for runs of whole groups of about ``rows`` rows together.

    Groups are runs of equal ``keys``, so the input must be sorted by them. A larger group stands alone.
    """
    held: list[pa.RecordBatch] = []
    for batch in (*_filled(batches), None):
        if batch is not None:
            held.append(batch)
        if not held or (batch is not None and sum(b.num_rows for b in held) < rows):
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        group = _numbers(table, keys)
        end = table.num_rows if batch is None else int(np.searchsorted(group, group[-1]))  # the last group may go on
        first = 0
        while first < end:
            last = min(first + rows, end)
            if last < end:
                last = int(np.searchsorted(group, group[last])) if group[last] > group[first] else int(
                    np.searchsorted(group, group[first], "right"))
            yield table.slice(first, last - first), group[first:last] - group[first]
            first = last
        held = table.slice(end).to_batches() if end < table.num_rows else []


def _filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b for b in batches if b.num_rows)


def _numbers(table: pa.Table, keys: list[str]) -> np.ndarray:
    """0, 0, 1, ...: the number of the run of equal keys that each row is in."""
    new = np.zeros(table.num_rows, bool)
    for key in keys:
        column = table.column(key)
        differ = pc.not_equal(column.slice(1), column.slice(0, len(column) - 1))
        new[1:] |= differ.to_numpy(zero_copy_only=False).astype(bool)
    return np.cumsum(new)
