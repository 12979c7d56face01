"""Ragged arrays: variable-length rows in flat NumPy arrays, used by tasks to process texts, words and token ids."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The offsets run from 0 to the number of values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | Sequence[int]
    ) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, strings: pa.Array | Sequence[bytes]) -> RaggedArray:
        """Build a ragged array from the bytes of string or binary values. Nulls become empty rows."""
        array = (
            strings
            if isinstance(strings, pa.Array)
            else pa.array(strings, pa.large_binary())
        )
        if not len(array):
            return cls.of_lengths(np.empty(0, np.uint8), [])
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Build a ragged array from an Arrow list array. Nulls become empty rows."""
        values = lists.flatten().to_numpy(zero_copy_only=False)
        return cls.of_lengths(values, lists.value_lengths().fill_null(0).to_numpy())

    @classmethod
    def assemble(cls, parts: Sequence[tuple[np.ndarray, RaggedArray]]) -> RaggedArray:
        """Merge ``(row indices, array)`` parts into one array, restoring the original row order."""
        row_indices, values, lengths = zip(
            *((indices, part.values, part.lengths) for indices, part in parts)
        )
        stacked = cls.of_lengths(np.concatenate(values), np.concatenate(lengths))
        return stacked.take(np.argsort(np.concatenate(row_indices)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.offsets[1:]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray | slice) -> RaggedArray:
        lengths = self.lengths[indices]
        return RaggedArray.of_lengths(
            self.values[span_indices(self.starts[indices], lengths)], lengths
        )

    def joined(self, row_indices: RaggedArray) -> RaggedArray:
        """Concatenate the rows selected by each sequence of row indices into one output row."""
        gathered = RaggedArray.of_bytes(self.to_binary().take(row_indices.values))
        return RaggedArray(
            gathered.values.view(self.values.dtype),
            gathered.offsets[row_indices.offsets] // self.values.itemsize,
        )

    def with_first(self, value: int) -> RaggedArray:
        return RaggedArray.of_lengths(
            np.insert(self.values, self.starts, value), self.lengths + 1
        )

    def with_last(self, value: int) -> RaggedArray:
        return RaggedArray.of_lengths(
            np.insert(self.values, self.ends, value), self.lengths + 1
        )

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices covered by each span, concatenated in span order."""
    shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shifts + np.arange(len(shifts))


def deduplicate_spans(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Dictionary-encode sorted, disjoint spans, returning the distinct contents and each span's index into them."""
    boundaries = np.zeros(2 * len(starts) + 1, np.int64)
    boundaries[1::2], boundaries[2::2] = starts, ends
    encoded = (
        RaggedArray(values, boundaries)
        .to_binary()
        .take(np.arange(1, len(boundaries), 2))
        .dictionary_encode()
    )
    distinct = RaggedArray.of_bytes(encoded.dictionary)
    return (
        RaggedArray(
            distinct.values.view(values.dtype), distinct.offsets // values.itemsize
        ),
        encoded.indices.to_numpy(),
    )


def find_runs(
    mask: np.ndarray, offsets: np.ndarray, max_length: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of True in ``mask``, split at ``offsets`` and every ``max_length`` values."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    if max_length is None or (ends - starts <= max_length).all():
        return starts, ends
    n_parts = -((starts - ends) // max_length)
    starts = np.repeat(starts, n_parts) + max_length * span_indices(
        np.zeros_like(n_parts), n_parts
    )
    return starts, np.minimum(starts + max_length, np.repeat(ends, n_parts))


def find_equal_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def blocks(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with at most ``max_values`` values in total. A longer row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
