"""NumPy helpers shared by the text operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import zstandard

Part = TypeVar("Part")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + size)` into one array."""
    ends = np.cumsum(sizes)
    indices = np.repeat(starts - (ends - sizes), sizes)
    indices += np.arange(len(indices))
    return indices


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def find_in_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def batch_by_size(
    items: Iterable[Part], size_fn: Callable[[Part], int], target_size: int
) -> Iterator[list[Part]]:
    """Batch consecutive items, yielding each batch once it reaches `target_size`. The last may be smaller."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow ListArray by splitting `values` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), pa.array(values)
    )


def pack(values: np.ndarray) -> bytes:
    """Compress an array with zstd one byte plane at a time, so near-constant high bytes compress well."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    stream = zstandard.ZstdCompressor(level=1).compressobj(values.nbytes)
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(blocks) + stream.flush()


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.stack(planes, axis=1).view(dtype).ravel()


def pack_runs(columns: np.ndarray, starts: Sequence[int] = (0,)) -> list[bytes]:
    """Compress each row range of 64-bit integer columns as in `pack`, omitting each column's unused high bytes."""
    widths, planes = [], []
    for column in columns:
        # ZigZag encoding moves the sign to the lowest bit, so small negative values also need few bytes.
        is_signed = column.min(initial=0) < 0
        unsigned = np.ascontiguousarray(
            (column << 1) ^ (column >> 63) if is_signed else column
        ).view(np.uint64)
        width = max((int(unsigned.max(initial=0)).bit_length() + 7) // 8, 1)
        widths.append(-width if is_signed else width)
        planes.extend(
            unsigned.view(np.uint8)[byte_index::8].copy() for byte_index in range(width)
        )
    header = np.array([len(widths), *widths], np.int8).tobytes()
    compressor = zstandard.ZstdCompressor(level=1)

    def compress_run(start: int, stop: int) -> Iterator[bytes]:
        stream = compressor.compressobj(int(stop - start) * len(planes))
        for plane in planes:
            yield stream.compress(plane[start:stop]) + stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        yield stream.flush()

    return [
        b"".join([header, *compress_run(*run)])
        for run in pairwise([*starts, columns.shape[1]])
    ]


def unpack_run(packed: bytes) -> np.ndarray:
    widths = np.frombuffer(packed, np.int8, packed[0], 1).tolist()
    decompressed = zstandard.decompress(memoryview(packed)[1 + len(widths) :])
    planes = np.frombuffer(decompressed, np.uint8).reshape(sum(map(abs, widths)), -1)
    columns = np.zeros((len(widths), planes.shape[1]), np.int64)
    plane_iter = iter(planes)
    for column, width in zip(columns, widths):
        for byte_index in range(abs(width)):
            column.view(np.uint8)[byte_index::8] = next(plane_iter)
        if width < 0:
            column[:] = (column.view(np.uint64) >> 1).view(np.int64) ^ -(column & 1)
    return columns
