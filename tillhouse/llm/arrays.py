"""NumPy helpers for text batches stored as ragged arrays: many short lists flattened into one array."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Multipliers of the SplitMix64 finalizer.
_MIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the end offset of the last list."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans per group. Groups must cover disjoint, ascending ranges."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    groups = groups[order]
    run_starts, run_lengths = find_runs(
        np.cumsum(starts > np.roll(max_ends, 1)), groups
    )
    return (
        starts[run_starts],
        max_ends[run_starts + run_lengths - 1],
        groups[run_starts],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes uint64 values uniformly."""
    values = (values ^ (values >> 30)) * _MIX[0]
    values = (values ^ (values >> 27)) * _MIX[1]
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of `width` hashes."""
    window_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        window_hashes *= _MIX[0]
        window_hashes += hashes[shift : shift + len(window_hashes)]
    return mix64(window_hashes)


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index in `values` of the minimum of each sliding window, taking the first on ties."""
    n_windows = max(len(values) - width + 1, 0)
    minima = values[:n_windows].copy()
    min_offsets = np.zeros(n_windows, np.int32)
    for shift in range(1, width):
        candidates = values[shift : shift + n_windows]
        np.putmask(min_offsets, candidates < minima, shift)
        np.minimum(minima, candidates, out=minima)
    return np.arange(n_windows) + min_offsets


def pack_binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack a flat array into an Arrow binary array whose value i holds `lengths[i]` elements."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * data.itemsize),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def unpack_binary(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Invert `pack_binary`, returning the flattened elements and the element count of each value."""
    values = combine_chunks(values.cast(pa.large_binary()))
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    elements = np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return elements, np.diff(offsets) // elements.itemsize


def combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def make_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(values: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return values.value_lengths().fill_null(0).to_numpy()


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode `values`, returning the distinct values and each element's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def index_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is missing."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def hash_byte_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class WordBatch:
    """A batch of texts split into words, indexed across the whole batch. Null texts have no words.

    `data` holds the UTF-8 bytes of the texts, each followed by a line feed. `text_bounds`, `starts` and
    `ends` are byte offsets into it. Text i spans the word indices `bounds[i]:bounds[i + 1]`.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.data, sizes = unpack_binary(terminated)
        self.text_bounds = lengths_to_offsets(sizes)
        self._in_word = ~is_space(self.data)
        word_boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return parent_indices(self.counts)

    def strings(self) -> pa.Array:
        return pack_binary(self.data[self._in_word], self.ends - self.starts)

    def hashes(self) -> np.ndarray:
        vocabulary, indices = distinct(self.strings())
        return hash_byte_strings(vocabulary)[indices]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the first word index of each `width`-word sliding window. Windows never cross text boundaries."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def phrases(self, indices: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Return phrases of `lengths[i]` words starting at word `indices[i]`, joined by single spaces."""
        mask = self._in_word.copy()
        mask[self.ends] = True
        buffer = self.data[mask]
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        buffer[offsets[1:] - 1] = 0x20
        joined = buffer.tobytes()
        return [
            joined[start:end]
            for start, end in zip(
                offsets[indices].data, (offsets[indices + lengths] - 1).data
            )
        ]
