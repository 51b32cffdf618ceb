"""Array arithmetic for work inside tasks.

Many lists are held as one flat array and their *bounds*: list ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of SplitMix64.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that every output bit depends on every input bit."""
    mixed = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of lists with these lengths, the number of its list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The places at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return np.flatnonzero(begins)


def iter_slices(length: int, step: int) -> Iterator[slice]:
    return (slice(start, min(start + step, length)) for start in range(0, length, step))


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The polynomial rolling hash of every ``width`` consecutive unsigned 64-bit values, built by doubling."""
    if len(values) < width:
        return values[:0]
    if width == 1:
        return values * GOLDEN_GAMMA
    if width % 2:
        return (
            rolling_hashes(values[:-1], width - 1) + values[width - 1 :]
        ) * GOLDEN_GAMMA
    half = width // 2
    halves = rolling_hashes(values, half)
    return halves[:-half] * pow(GOLDEN_GAMMA, half, 2**64) + halves[half:]


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of the bytes, which are read eight at a time."""
    eight_at = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    counts = (lengths + 7) >> 3
    last = np.cumsum(counts) - 1
    place = concat_ranges(0, counts)
    limbs = eight_at[np.repeat(starts, counts) + (place << 3)]
    limbs[last] <<= ((-lengths & 7) << 3).astype(np.uint64)
    running = np.cumsum(mix64(limbs + place.view(np.uint64) * GOLDEN_GAMMA))
    return mix64(
        np.diff(running[last], prepend=np.uint64(0)) + lengths.astype(np.uint64)
    )


def to_list_array(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The flat values and the bounds of Arrow lists of numbers; a null list is empty."""
    lists = ensure_contiguous(lists)
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    buffers = [
        None,
        pa.array(bounds, pa.int32()).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary_array(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and the bounds of Arrow strings or binaries; a null is empty."""
    values = ensure_contiguous(values).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def ensure_contiguous(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
