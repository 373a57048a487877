"""Feature counts as a task sees them.

In a DataFrame, a sample's counts are two lists of equal length: ``features``, ascending, and ``counts``.
Arrow stores a batch of such lists exactly like a compressed sparse row matrix, so no row is ever converted
on its own.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

COUNT_COLUMNS = "features ARRAY<INT>, counts ARRAY<INT>"

# Maps dense rows of counts to one score per class.
Scorer = Callable[[np.ndarray], np.ndarray]


def to_single_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column of a batch or a table as one array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def from_lists(column: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    """A column of equally long lists as a matrix; only an empty column needs the ``width``."""
    return to_single_array(column).flatten().to_numpy().reshape(len(column), width)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The index ranges with these starts and lengths, one after the other."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts."""
    starts = np.ones(len(keys), bool)
    starts[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(starts)


def to_dense_row(row: Mapping[str, list[int]], width: int) -> np.ndarray:
    """The ``features`` and ``counts`` of a single row with their zeros filled in."""
    values = np.zeros(width)
    values[np.array(row["features"], np.uint32)] = row["counts"]
    return values


def perturb_row(
    row: np.ndarray, features: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Copies of a dense row, each with one count replaced."""
    rows = np.tile(row, (len(counts), 1))
    rows[np.arange(len(counts)), features] = counts
    return rows


@dataclass(frozen=True)
class CountMatrix:
    """Sparse rows over ``width`` features; row ``i`` owns the cells from ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    counts: np.ndarray
    width: int

    @classmethod
    def from_arrow(cls, features: pa.Array, counts: pa.Array, width: int) -> Self:
        """View two list columns as a matrix."""
        features = to_single_array(features)
        counts = to_single_array(counts)
        offsets = features.offsets.to_numpy()
        return cls(
            offsets - offsets[0],
            features.flatten().to_numpy(),
            counts.flatten().to_numpy(),
            width,
        )

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table, width: int) -> Self:
        """View the ``features`` and ``counts`` of a batch as a matrix."""
        return cls.from_arrow(rows["features"], rows["counts"], width)

    @classmethod
    def of_list(cls, rows: pa.ListScalar, width: int) -> Self:
        """View one list of structs with ``features`` and ``counts`` as a matrix."""
        return cls.from_arrow(
            rows.values.field("features"), rows.values.field("counts"), width
        )

    @classmethod
    def from_cells(
        cls, cells: np.ndarray, counts: np.ndarray, shape: tuple[int, int]
    ) -> Self:
        """Build a matrix from ascending cell numbers ``row * width + feature``."""
        n_rows, width = shape
        offsets = np.searchsorted(cells, np.arange(n_rows + 1) * width).astype(np.int32)
        return cls(offsets, (cells % width).astype(np.int32), counts, width)

    @classmethod
    def unpack(cls, packed: pa.Array | pa.ChunkedArray, width: int) -> Self:
        """Undo ``pack``."""
        packed = to_single_array(packed).cast(pa.binary())
        edges = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset :][
            : len(packed) + 1
        ]
        content = np.frombuffer(packed.buffers()[2] or b"", np.uint8)[
            edges[0] : edges[-1]
        ]
        first = np.flatnonzero(content >= 128)
        digit = np.arange(len(content)) - np.repeat(
            first, np.diff(first, append=len(content))
        )
        gaps, counts = (
            np.add.reduceat((content & 127) << 7 * digit, first).reshape(-1, 2).T
        )
        offsets = np.searchsorted(first, edges - edges[0]) // 2
        reached = np.append(0, np.cumsum(gaps))
        features = reached[1:] - np.repeat(reached[offsets[:-1]], np.diff(offsets))
        return cls(offsets, features.astype(np.int32), counts.astype(np.int32), width)

    def pack(self) -> pa.Array:
        """Each row as a few bytes, which are equal for equal rows.

        A cell is the gap to the feature before it and its count. Both have digits of seven bits, the first marked.
        """
        gaps = np.diff(self.features, prepend=0)
        first = self.offsets[:-1][np.diff(self.offsets) > 0]
        gaps[first] = self.features[first]
        numbers = np.column_stack([gaps, self.counts]).ravel().astype(np.uint32)
        n_digits = np.searchsorted(128 ** np.arange(1, 5), numbers, "right") + 1
        digit = concat_ranges(np.zeros_like(n_digits), n_digits)
        content = (
            np.repeat(numbers, n_digits) >> 7 * digit & 127 | (digit == 0) << 7
        ).astype(np.uint8)
        edges = np.append(0, np.cumsum(n_digits))[2 * self.offsets].astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, pa.py_buffer(edges), pa.py_buffer(content)]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_row(self, cell_values: np.ndarray) -> pa.ListArray:
        """One value per cell as a list column with one list per row."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), cell_values)

    def dense(
        self, rows: np.ndarray | None = None, dtype: type = np.float64
    ) -> np.ndarray:
        """The given rows, by default all, with their zeros filled in."""
        rows = np.arange(len(self)) if rows is None else rows
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        cells = concat_ranges(self.offsets[rows], lengths)
        values = np.zeros((len(rows), self.width), dtype)
        values[np.repeat(np.arange(len(rows)), lengths), self.features[cells]] = (
            self.counts[cells]
        )
        return values

    def blocks(
        self, size: int = 512, where: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(row numbers, dense rows)`` in blocks that keep a task's memory small."""
        rows = np.arange(len(self)) if where is None else np.flatnonzero(where)
        for start in range(0, len(rows), size):
            yield rows[start : start + size], self.dense(rows[start : start + size])

    def apply(
        self, function: Scorer, n_outputs: int, where: np.ndarray | None = None
    ) -> np.ndarray:
        """The outputs of a function of dense rows, for all rows or for those ``where`` is true."""
        return np.vstack(
            [
                np.empty((0, n_outputs)),
                *(function(values) for _, values in self.blocks(where=where)),
            ]
        )
