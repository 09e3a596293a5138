"""Vectorized NumPy hashing and indexing utilities that avoid per-word Python loops in tasks."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix with full avalanche, to uint64 values."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span ``data[start:end]``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        blocks = uint64_view[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        return mix64(blocks + remaining.astype(np.uint64) * GOLDEN_RATIO_64)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_extra = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, n_extra)
        pos = starts[span_ids] + 8 * expand_ranges(1, n_extra)
        hashes[long_spans] += np.add.reduceat(
            hash_blocks(pos, ends[span_ids] - pos), lengths_to_offsets(n_extra)[:-1]
        )
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of each sliding window of ``width`` hashes, indexed by window start."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense integer code for each 64-bit hash, and a representative index for each code.

    Each hash writes its index to a hash table slot selected by its low bits. The index left in the
    slot represents all equal hashes, and the few that collide with a different hash are retried.
    This is several times faster than sorting.
    """
    hashes, positions = hashes.view(np.int64), np.arange(len(hashes), dtype=np.int32)
    table = np.empty(1 << len(hashes).bit_length(), np.int32)

    def assign_representatives(
        values: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        slots = values & (len(table) - 1)
        table[slots] = indices
        candidates = table.take(slots)
        return candidates, indices[hashes.take(candidates) != values]

    representatives, pending = assign_representatives(hashes, positions)
    while len(pending):
        representatives[pending], pending = assign_representatives(
            hashes.take(pending), pending
        )
    unique_indices = np.flatnonzero(representatives == positions)
    codes = np.empty(len(hashes), np.int32)
    codes[unique_indices] = positions[: len(unique_indices)]
    return codes.take(representatives), unique_indices


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View segments of ``data`` as an Arrow binary array. ``offsets`` are in elements, not bytes."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def span_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy spans of UTF-8 bytes into an Arrow string array."""
    lengths = ends - starts
    return binary_array(
        data[expand_ranges(starts, lengths)], lengths_to_offsets(lengths)
    ).view(pa.string())


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and their ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class SortedHashes:
    """A set of signed 64-bit hashes, backed by an array sorted in ascending order."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes

    @cached_property
    def _occupied(self) -> np.ndarray:
        """A bitmap prefilter on the low bits that lets most misses skip the binary search."""
        bitmap = np.zeros(4 << max(len(self.hashes).bit_length(), 16), bool)
        bitmap[self.hashes & (len(bitmap) - 1)] = True
        return bitmap

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching queries, and of their first matches in ``hashes``."""
        queries = queries.view(np.int64)
        candidates = np.flatnonzero(self._occupied[queries & (len(self._occupied) - 1)])
        candidates = candidates[np.argsort(queries[candidates])]
        indices = np.searchsorted(self.hashes, queries[candidates])
        is_match = self.hashes.take(indices, mode="clip") == queries[candidates]
        return candidates[is_match], indices[is_match]


class HashCache:
    """A direct-mapped cache from signed 64-bit hashes to floats, with ``2 ** bits`` slots."""

    def __init__(self, bits: int) -> None:
        self._slots = np.zeros(1 << bits, [("hash", np.int64), ("value", np.float64)])
        # Hash 0 maps to slot 0, so leaving that slot zero-initialized would give a false hit.
        self._slots["hash"][0] = 1

    def recall(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a value for each hash, and the indices of cache misses, whose values are invalid."""
        entries = self._slots.take(hashes & (len(self._slots) - 1))
        return entries["value"], np.flatnonzero(entries["hash"] != hashes)

    def remember(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Cache the values, evicting any existing entries in their slots."""
        entries = np.rec.fromarrays([hashes, values], self._slots.dtype)
        self._slots[hashes & (len(self._slots) - 1)] = entries
