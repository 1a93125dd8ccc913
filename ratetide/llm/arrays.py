"""NumPy views of Arrow columns for vectorised text processing within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

Batches = Iterable[pa.RecordBatch]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def split_by_size(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield row ranges of at most ``max_size`` values. An oversized row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> Ragged:
        """View the bytes of a string or binary column as ``dtype``. Nulls become empty rows."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_arrow(self) -> pa.Array:
        """Return an Arrow binary column containing the bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, dtype: DTypeLike = np.float64) -> np.ndarray:
        totals = np.zeros(len(self), dtype)
        is_nonempty = self.lengths > 0
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty], dtype=dtype
        )
        return totals

    def parts(self, chunk_size: int) -> Iterator[tuple[slice, Ragged]]:
        """Yield the row slice and a view for each chunk of about ``chunk_size`` values."""
        for start, stop in split_by_size(self.offsets, chunk_size):
            offsets = self.offsets[start : stop + 1]
            yield slice(start, stop), Ragged(
                self.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def with_values(self, values: np.ndarray) -> Ragged:
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values within each row by a boolean ``mask``, preserving the row count."""
        return Ragged(
            self.values[mask], lengths_to_offsets(self.with_values(mask).sums(np.int64))
        )


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return a binary column of ``data[start:end]`` for each range. Ranges may overlap."""
    return Ragged(
        data[concat_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    ).to_arrow()


def iter_slices(
    column: pa.Array | pa.ChunkedArray, target_bytes: int
) -> Iterator[slice]:
    """Yield row slices of a string or binary column, each about ``target_bytes`` in size."""
    row_sizes = Ragged.from_arrow(column).lengths + 16
    return (
        slice(start, stop)
        for start, stop in split_by_size(lengths_to_offsets(row_sizes), target_bytes)
    )


def rebatch_by_group(
    batches: Batches, key_cols: list[str], payload_col: str, target_bytes: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch input sorted by ``key_cols`` into tables of complete groups, with group offsets.

    Each table holds about ``target_bytes`` of ``payload_col``. Unlike ``applyInArrow``, this has
    no per-group overhead, which matters when most groups have only two or three rows.
    """

    def split_table(
        table: pa.Table, offsets: np.ndarray
    ) -> Iterator[tuple[pa.Table, np.ndarray]]:
        for start, stop in split_by_size(
            Ragged.from_arrow(table[payload_col]).offsets[offsets], target_bytes
        ):
            yield table[offsets[start] : offsets[stop]], offsets[
                start : stop + 1
            ] - offsets[start]

    pending = []
    for batch in batches:
        if batch.num_rows:
            table = pa.concat_tables([*pending, pa.table(batch)]).combine_chunks()
            group_offsets = run_offsets(*(table[key].to_numpy() for key in key_cols))
            yield from split_table(table, group_offsets[:-1])
            pending = [table[group_offsets[-2] :]]
    for table in pending:
        yield table, np.array([0, table.num_rows])
