"""NumPy helpers for ragged arrays, which store many short sequences contiguously in one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values without collisions."""
    values = values.astype(np.uint64) + GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent sequence."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the group minimum for each element. Group ids must be less than the number of elements."""
    group_mins = np.full(len(group_ids), np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(group_mins, group_ids, values)
    return group_mins[group_ids]


def varies_in_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a mask marking elements whose group contains more than one distinct integer."""
    return min_per_group(group_ids, values) != ~min_per_group(group_ids, ~values)


def merge_spans(
    parent_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent half-open spans within each parent. The result is sorted by parent and start."""
    stride = ends.max(initial=0) + 1
    starts = np.sort(parent_indices * stride + starts)
    ends = np.sort(parent_indices * stride + ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return (
        starts[is_new_span] // stride,
        starts[is_new_span] % stride,
        ends[np.roll(is_new_span, -1)] % stride,
    )


def build_list_array(
    lengths: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def build_span_lists(
    num_lists: int, parent_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Group spans into `num_lists` lists, one per parent. Spans must be sorted by parent index."""
    return build_list_array(
        np.bincount(parent_indices, minlength=num_lists),
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
    )


def flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten lists of spans into arrays of parent indices, starts and ends."""
    flat = spans.flatten()
    return (
        list_parent_indices(spans),
        flat.field("start").to_numpy(),
        flat.field("end").to_numpy(),
    )


def list_parent_indices(values: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each flattened element. Null lists are treated as empty."""
    return lengths_to_parent_indices(values.value_lengths().fill_null(0).to_numpy())


def build_binary_array(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array by slicing `data` at the given byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_bytes(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Null strings are treated as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )
