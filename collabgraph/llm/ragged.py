"""Ragged arrays backed by flat NumPy arrays, with conversions to and from Spark's Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Limits memory use, since intermediate arrays are roughly 20 times the size of the input text.
SLICE_SIZE = 4 << 20


class Ragged:
    """An array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets
        self.lengths = np.diff(offsets)

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_rows(cls, rows: Sequence[Sequence[int]], dtype) -> "Ragged":
        return cls.of_lengths(
            np.fromiter(chain.from_iterable(rows), dtype), [len(row) for row in rows]
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build a ragged array from an Arrow list array without nulls."""
        return cls.of_lengths(
            lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype=np.uint8) -> "Ragged":
        """Build a ragged array from an Arrow string or binary array without nulls, viewing its bytes as `dtype`."""
        strings = strings.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = strings.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def stacked(cls, arrays: Sequence["Ragged"]) -> "Ragged":
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls.of_lengths(
            np.concatenate([array.values for array in arrays]), lengths
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def owners(self, dtype=np.int64) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self), dtype=dtype), self.lengths)

    def rows(self, start: int, stop: int) -> "Ragged":
        """Return the rows in `[start, stop)` without copying their values."""
        offsets = self.offsets[start : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def distinct_parts(self, is_start: np.ndarray) -> tuple["Ragged", "Ragged"]:
        """Split rows of bytes wherever `is_start` is true and dictionary-encode the parts.

        Returns the distinct parts, and each row as a list of indices into them.
        """
        is_start[self.offsets[:-1][self.lengths > 0]] = True
        bounds = np.append(np.flatnonzero(is_start), len(is_start))
        parts = Ragged(self.values, bounds).to_binary().dictionary_encode()
        return Ragged.of_bytes(parts.dictionary), Ragged(
            parts.indices.to_numpy(), bounds.searchsorted(self.offsets)
        )

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index. Arrow copies whole rows, whereas NumPy would need an index for every value."""
        return Ragged.of_bytes(
            self._as_arrow().take(pa.array(row_indices)), self.values.dtype
        )

    def spell(self, index_lists: "Ragged") -> "Ragged":
        """Concatenate the rows referenced by each list in `index_lists`, producing one output row per list."""
        selected = self.take(index_lists.values)
        return Ragged(selected.values, selected.offsets[index_lists.offsets])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean `mask`, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce `values`, which must align with `self.values`, row by row with `ufunc`. Empty rows yield zero."""
        result = np.zeros(len(self), values.dtype)
        is_nonempty = self.lengths > 0
        result[is_nonempty] = ufunc.reduceat(values, self.offsets[:-1][is_nonempty])
        return result

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        return self._as_arrow().cast(pa.binary())

    def _as_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def lengths_to_offsets(lengths) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split `texts` on ASCII whitespace. Return the vocabulary, and each text as indices into it."""
    words = pc.ascii_split_whitespace(texts)
    encoded = words.flatten().dictionary_encode()
    word_ids = Ragged.of_lengths(
        encoded.indices.to_numpy(), pc.list_value_length(words).to_numpy()
    )
    empty_id = pc.index(encoded.dictionary, "").as_py()
    return encoded.dictionary, (
        word_ids if empty_id < 0 else word_ids.where(word_ids.values != empty_id)
    )


def iter_slices(column: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split a string or list column at row boundaries into slices of about `slice_size` bytes or elements."""
    length_fn = pc.list_value_length if column.type.num_fields else pc.binary_length
    starts = lengths_to_offsets(length_fn(column).to_numpy())[:-1]
    split_points = (np.flatnonzero(np.diff(starts // slice_size)) + 1).tolist()
    return map(slice, [0, *split_points], [*split_points, len(column)])


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply `func` as an Arrow UDF to a column without nulls, one slice at a time to bound memory use."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[row_slice]) for row_slice in iter_slices(batch)]
        )

    return arrow_udf(process_batch, return_type)(column)
