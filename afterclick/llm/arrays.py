"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
MIX_MULTIPLIER_2 = 0x94D049BB133111EB


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine each ordered pair of 64-bit hashes into one 64-bit hash."""
    mixed = left * GOLDEN_GAMMA + right
    mixed ^= mixed >> 30
    mixed *= MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    offsets = segment_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


class HashGroups:
    """Groups equal hashes using a stable sort. Each hash is a row of one or more 64-bit lanes."""

    def __init__(self, hashes: np.ndarray):
        # Sorting the high bits with the row index packed into the low bits is several times faster than `argsort`.
        index_bits = len(hashes).bit_length()
        packed = np.sort(
            hashes[:, 0] >> index_bits << index_bits
            | np.arange(len(hashes), dtype=np.uint64)
        )
        self._arrange(hashes, (packed & (1 << index_bits) - 1).view(np.int64))
        if len(self.starts) != np.count_nonzero(run_start_mask(packed >> index_bits)):
            self._arrange(hashes, np.lexsort(hashes.T[::-1]))

    def _arrange(self, hashes: np.ndarray, order: np.ndarray) -> None:
        sorted_hashes = hashes.take(order, axis=0)
        self.order = order
        self.starts = np.flatnonzero(run_start_mask(*sorted_hashes.T))
        self.sizes = np.diff(self.starts, append=len(order))
        self.distinct = sorted_hashes.take(self.starts, axis=0)

    def reduce(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-element values into one value per group."""
        return reducer.reduceat(values[self.order], self.starts, dtype=np.int64)

    def spread(self, values: np.ndarray, sizes: np.ndarray | None = None) -> np.ndarray:
        """Scatter one value per group, or per subgroup of the given `sizes`, back to the original elements."""
        result = np.empty(len(self.order), values.dtype)
        result[self.order] = np.repeat(values, self.sizes if sizes is None else sizes)
        return result


def unpack_binary(array: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from `data` and byte `offsets`, without copying `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as varints (seven bits per byte, so small values take one byte). Returns bytes and offsets."""
    remaining = values.astype(np.int64).view(np.uint64)
    offsets = segment_offsets(
        1
        + np.searchsorted(
            1 << np.arange(7, 64, 7, dtype=np.uint64), remaining, side="right"
        )
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = (
            remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    return data, offsets


def decode_varints(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while (has_more := data[positions - 1] > 127).any():
        pending = pending[has_more]
        positions = positions[has_more] - 1
        values[pending] = values[pending] << 7 | data[positions] & 127
    return values


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], most_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into evenly sized slices of about `most_bytes` of `text`.

    A slice can exceed the limit by at most one row.
    """
    for batch in batches:
        offsets = segment_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        )
        num_slices = -(-offsets[-1] // most_bytes)
        starts = np.flatnonzero(
            run_start_mask(offsets[:-1] * num_slices // max(offsets[-1], 1))
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
