"""Text batches stored as flat arrays, so that a task processes a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 2 << 20


def block_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous row slices whose total size, excluding the last row, is below ``limit``."""
    if len(sizes):
        boundaries = (
            np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit)) + 1
        ).tolist()
        yield from map(slice, [0, *boundaries], [*boundaries, len(sizes)])


def value_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; 0 for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds at most roughly ``limit`` bytes of ``column``."""
    for batch in batches:
        for row_slice in block_slices(value_sizes(batch[column]), limit):
            yield batch[row_slice]
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS, so reused workers do not retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive range sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_range_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the range containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each range. Empty ranges sum to 0."""
    return np.bincount(offsets_to_range_ids(offsets), values, len(offsets) - 1)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted by start."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_span_start], max_ends[np.roll(is_span_start, -1)]


def build_struct_lists(rows: np.ndarray, n_rows: int, **fields) -> pa.ListArray:
    """Build one struct list per row. ``rows`` holds each struct's row index, sorted ascending."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudo-random permutation of unsigned 64-bit integers."""
    values = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words of a text batch. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        return hash_values(self.vocabulary)[self.codes]


def hash_values(values: pa.LargeBinaryArray) -> np.ndarray:
    byte_strings = values.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts stored as concatenated UTF-8 bytes. Nulls are treated as empty strings."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> TextBatch:
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(bytes((data or b"")[offsets[0] : offsets[-1]]), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower_ascii(self) -> TextBatch:
        return TextBatch(self.data.lower(), self.offsets)

    def classify(self, lookup_table: bytes) -> np.ndarray:
        """Map each byte to its class using a 256-entry lookup table."""
        return np.frombuffer(self.data.translate(lookup_table), np.uint8)

    def words(self, byte_classes: np.ndarray) -> WordBatch:
        """Tokenize into maximal runs of bytes of the same class, dropping class 0."""
        boundaries = self._cuts(byte_classes[1:] != byte_classes[:-1])
        return self._pieces(boundaries, byte_classes[boundaries[:-1]] != 0)

    def split(self, split_mask: np.ndarray) -> WordBatch:
        """Split between each pair of adjacent bytes flagged in the mask, keeping all tokens."""
        boundaries = self._cuts(split_mask)
        return self._pieces(boundaries, np.ones(len(boundaries) - 1, bool))

    def _cuts(self, split_mask: np.ndarray) -> np.ndarray:
        is_boundary = np.empty(len(self.data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[self.offsets] = True
        return np.flatnonzero(is_boundary)

    def _pieces(self, boundaries: np.ndarray, keep_mask: np.ndarray) -> WordBatch:
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        indices = np.flatnonzero(keep_mask)
        tokens = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).take(indices)
        encoded = tokens.dictionary_encode()
        starts = boundaries[indices]
        return WordBatch(
            vocabulary=encoded.dictionary,
            codes=encoded.indices.to_numpy(),
            starts=starts,
            ends=boundaries[indices + 1],
            offsets=np.searchsorted(starts, self.offsets),
        )

    def code_points_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets, both relative to the start of the batch."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
