"""NumPy helpers shared by tasks: hashing, sliding windows, ragged arrays and spans."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB


def mix(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed uint64 hashes using SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def window_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` tokens, doubling the hashed length at each step."""
    if len(tokens) < width:
        return np.empty(0, np.uint64)
    tokens = tokens.astype(np.uint64, copy=False)
    hashes, length = tokens, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-length] * pow(GOLDEN_RATIO_64, length, 2**64) + hashes[length:]
        )
        length *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + tokens[length:]
            length += 1
    return mix(hashes)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of every sliding window of ``width`` values."""
    length = 1
    while length < width:
        step = min(length, width - length)
        values = np.minimum(values[:-step], values[step:])
        length += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given consecutive segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def has_equal_neighbour(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that equal the previous or next value."""
    equals_next = values[1:] == values[:-1]
    mask = np.zeros(len(values), bool)
    mask[1:] = equals_next
    mask[:-1] |= equals_next
    return mask


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``.

    An item that exceeds the limit gets its own slice.
    """
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort and merge overlapping or adjacent spans per group. Positions must be below 2**31."""
    unique_ids, group_indices = np.unique(group_ids, return_inverse=True)
    start_keys = np.sort((group_indices << 32) + starts)
    end_keys = np.sort((group_indices << 32) + ends)
    is_start = np.ones(len(start_keys), bool)
    is_start[1:] = start_keys[1:] > end_keys[:-1]
    start_keys = start_keys[is_start]
    end_keys = end_keys[np.roll(is_start, -1)]
    return unique_ids[start_keys >> 32], start_keys & 0xFFFFFFFF, end_keys & 0xFFFFFFFF


def build_list_array(
    row_ids: np.ndarray, values: pa.Array | np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists by ``row_ids``, which must be sorted."""
    offsets = np.searchsorted(row_ids, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def build_span_lists(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Build an ``array<struct<start: int, end: int>>`` column from spans sorted by row."""
    bounds = [starts.astype(np.int32), ends.astype(np.int32)]
    return build_list_array(
        row_ids, pa.StructArray.from_arrays(bounds, ["start", "end"]), num_rows
    )


class HashSet:
    """A sorted set of hashes with a bitmap prefilter that quickly rejects most non-members."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes).astype(np.uint64)
        self._mask = 2 ** min(len(self.hashes).bit_length() + 6, 25) - 1
        self._flags = np.zeros(self._mask + 1, bool)
        self._flags[self.hashes & self._mask] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up uint64 ``hashes`` and return each match's input position and rank in the set."""
        candidates = np.flatnonzero(self._flags[(hashes & self._mask).view(np.int64)])
        ranks = np.searchsorted(self.hashes, hashes[candidates]).clip(max=len(self) - 1)
        is_member = self.hashes[ranks] == hashes[candidates]
        return candidates[is_member], ranks[is_member]
