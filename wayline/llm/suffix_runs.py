"""Suffix selection, sorted runs and repeat detection for a sparse suffix array.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer:
the position in its first four fifths where the following bytes have the lowest hash.
Identical windows have anchors at the same offset, and adjacent windows usually
share an anchor. Sorting only the suffixes that start at an anchor (about one in
eighty) therefore gives exact results, provided each carries its *lead*: the left
context, or the bytes of its windows that precede the anchor.

The last fifth of a window always follows the anchor. A suffix's prefix of that length
is its *key*, and suffixes with the same key are processed together. If a key is too
frequent for that, each of its windows is sorted as a separate suffix. These only need
to be colocated with identical windows, so they can be range-partitioned at any boundary.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, count, pairwise

import numpy as np

from wayline.llm.arrays import (
    lengths_to_offsets,
    pack,
    run_starts,
    fibonacci_hash,
    unpack,
)
from wayline.llm.loser_tree import (
    common_prefix_lengths,
    front_encode,
    front_decode,
    merge_runs,
)

# A leading tag byte separates anchored suffixes from individual windows in the sort order.
_ANCHORED, _SINGLE = b"\0", b"\1"
_POSITION_BITS = 24
_COMPARISON_BATCH_SIZE = 16384

# (row id, content hash, byte offset in the text)
SuffixLocation = tuple[int, int, int]
# (suffix, lead, start location)
SuffixEntry = tuple[bytes, bytes, SuffixLocation]


@dataclass(frozen=True)
class SuffixOrder:
    """Suffix selection rules and range partition boundaries."""

    window: int
    splitters: Sequence[bytes] = (_SINGLE,)
    frequent_keys: frozenset[bytes] = frozenset()

    @classmethod
    def cut_at(
        cls,
        window_size: int,
        keys: list[bytes],
        windows: list[bytes],
        frequent_keys: list[bytes],
    ) -> SuffixOrder:
        """Build an order that partitions anchored suffixes at `keys` and windows of `frequent_keys` at `windows`."""
        splitters = {
            *(_ANCHORED + key for key in keys),
            _SINGLE,
            *(_SINGLE + text for text in windows),
        }
        return cls(window_size, sorted(splitters), frozenset(frequent_keys))

    @property
    def ranges(self) -> int:
        return len(self.splitters) + 1

    @property
    def key_length(self) -> int:
        return max(1, self.window // 5)

    def key_of(self, window: bytes) -> bytes:
        return window[self.anchors(window)[1][0] :][: self.key_length]

    def runs(
        self, entries: Sequence[SuffixEntry], stride: int = 1
    ) -> Iterator[tuple[int, bytes]]:
        """Split sorted entries into groups of `stride` ranges and yield (group index, front-coded run) pairs."""
        start = 0
        while start < len(entries):
            group = bisect_right(self.splitters, entries[start][0]) // stride
            upper_bound = self.splitters[
                (group + 1) * stride - 1 : (group + 1) * stride
            ]
            end = (
                bisect_left(entries, tuple(upper_bound))
                if upper_bound
                else len(entries)
            )
            yield group, _SortedRun.pack(entries[start:end])
            start = end

    def anchors(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return arrays of each anchor's first window start, position and last window end.

        `text` must be at least one window and at most 16 MiB long.
        """
        grams_per_window = self.window - self.key_length + 1
        num_grams = len(text) - self.key_length + 1
        grams = np.ndarray(num_grams, "<u8", text + bytes(8), strides=1) << np.uint64(
            8 * max(0, 8 - self.key_length)
        )
        minimizers = fibonacci_hash(
            grams, 63 - _POSITION_BITS
        ) << _POSITION_BITS | np.arange(num_grams)
        covered = 1
        while covered < grams_per_window:
            step = min(covered, grams_per_window - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        starts = run_starts(minimizers)
        anchors = minimizers[starts] % (1 << _POSITION_BITS)
        return (
            starts,
            anchors,
            np.append(starts[1:], len(minimizers)) + (self.window - 1),
        )


class SuffixBlock:
    """Buffer of deduplicated suffixes for a block of texts.

    A suffix that recurs in the block with the same lead is recorded as a repeat
    and emitted once, so a group of duplicates adds at most one entry to each run.
    """

    def __init__(self, order: SuffixOrder):
        self._order = order
        self._places: dict[tuple[bytes, bytes], SuffixLocation] = {}
        self._repeats: list[tuple[int, int, int, int]] = []

    def __len__(self) -> int:
        return len(self._places) + len(self._repeats)

    def add(self, row_id: int, content_hash: int, text: bytes, offset: int) -> None:
        """Add the anchored suffixes of `text`, which starts at byte `offset` in the row with the given key."""
        order = self._order
        starts, anchors, ends = (column.tolist() for column in order.anchors(text))
        for start, anchor, end in zip(starts, anchors, ends):
            self._note(
                _ANCHORED + text[anchor:end],
                text[start:anchor],
                (row_id, content_hash, offset + anchor),
            )

    def sorted_entries(self) -> list[SuffixEntry]:
        return [
            (*entry, self._places[entry])
            for entry in sorted(self._places)
            if not self._is_frequent(entry[0])
        ]

    def repeats(self) -> np.ndarray:
        """Return the repeated spans found within this block, in the format used by `merge_spans`."""
        return merge_spans(np.array(self._repeats, np.int64).reshape(-1, 4).T)

    def _is_frequent(self, suffix: bytes) -> bool:
        keys = self._order.frequent_keys
        return (
            bool(keys)
            and suffix.startswith(_ANCHORED)
            and suffix[1 : 1 + self._order.key_length] in keys
        )

    def _note(self, suffix: bytes, lead: bytes, location: SuffixLocation) -> None:
        first_location = self._places.setdefault((suffix, lead), location)
        if first_location is not location:
            for row_id, content_hash, position in first_location, location:
                self._repeats.append(
                    (
                        row_id,
                        content_hash,
                        position - len(lead),
                        position + len(suffix) - 1,
                    )
                )
        elif self._is_frequent(suffix):
            (row_id, content_hash, position), text, window_size = (
                location,
                lead + suffix[1:],
                self._order.window,
            )
            for start in range(len(text) - window_size + 1):
                location = (row_id, content_hash, position - len(lead) + start)
                self._note(_SINGLE + text[start : start + window_size], b"", location)


class _SortedRun:
    @staticmethod
    def pack(entries: Sequence[SuffixEntry]) -> bytes:
        suffixes, leads, locations = zip(*entries)
        location_columns = (
            np.fromiter(chain.from_iterable(locations), np.int64).reshape(-1, 3).T
        )
        lead_lengths = np.fromiter(map(len, leads), np.int32, len(leads))
        return pack(
            *front_encode(suffixes),
            lead_lengths,
            np.frombuffer(b"".join(leads), np.uint8),
            *location_columns,
        )

    def __init__(self, packed: bytes):
        (
            lcp_lengths,
            tail_lengths,
            tails,
            lead_lengths,
            self._leads,
            *location_columns,
        ) = unpack(packed)
        self.suffixes = front_decode(lcp_lengths, tail_lengths, tails)
        self.places = np.array(location_columns)
        self._lead_offsets = lengths_to_offsets(lead_lengths)

    def lead(self, index: int) -> bytes:
        return self._leads[
            self._lead_offsets[index] : self._lead_offsets[index + 1]
        ].tobytes()


def merge_sorted_runs(packed_runs: Iterable[bytes]) -> list[SuffixEntry]:
    """Merge serialized runs into a single sorted list of entries."""
    runs = [_SortedRun(packed) for packed in packed_runs]
    decoded = [list(run.suffixes) for run in runs]
    entry_iterators = [
        zip(
            (suffix for suffix, _ in suffixes),
            map(run.lead, count()),
            zip(*run.places.tolist()),
        )
        for run, suffixes in zip(runs, decoded)
    ]
    return [
        next(entry_iterators[run_id])
        for run_id, _ in merge_runs(list(map(iter, decoded)))
    ]


def find_repeated_spans_in_range(
    order: SuffixOrder, packed_runs: Iterable[bytes]
) -> Iterator[np.ndarray]:
    """Merge one range's runs into its partition of the suffix array and yield the repeated spans."""
    runs = [_SortedRun(packed) for packed in packed_runs]
    if not runs:
        return
    merged = np.fromiter(
        chain.from_iterable(merge_runs([run.suffixes for run in runs])), np.int32
    )
    run_ids = merged[::2]
    lcp_lengths = merged[1::2] - len(_ANCHORED)
    entry_indices = np.empty(len(run_ids), np.int64)
    entry_indices[np.argsort(run_ids, kind="stable")] = np.arange(len(run_ids))
    locations = np.hstack([run.places for run in runs])
    run_offsets = lengths_to_offsets([run.places.shape[1] for run in runs])

    matches_previous_key = lcp_lengths >= order.key_length
    candidates = np.flatnonzero(
        matches_previous_key | np.append(matches_previous_key[1:], False)
    )
    key_starts = np.flatnonzero(~matches_previous_key[candidates])
    for start, end in pairwise(
        [*key_starts[run_starts(key_starts // _COMPARISON_BATCH_SIZE)], len(candidates)]
    ):
        batch = candidates[start:end]
        run_positions = zip(
            run_ids[batch].tolist(),
            (entry_indices[batch] - run_offsets[run_ids[batch]]).tolist(),
        )
        reversed_leads = [
            runs[run_id].lead(index)[::-1] for run_id, index in run_positions
        ]
        before, after = _compute_repeat_extents(
            order, lcp_lengths[batch], reversed_leads
        )
        row_ids, content_hashes, positions = locations[:, entry_indices[batch]]
        yield merge_spans(
            np.array([row_ids, content_hashes, positions - before, positions + after])[
                :, after > 0
            ]
        )


def _compute_repeat_extents(
    order: SuffixOrder, lcp_lengths: np.ndarray, reversed_leads: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return how many bytes the repeated windows extend before and after the start of each sorted suffix.

    Both extents are 0 for a suffix with no repeated windows. The window starting
    `offset` bytes before a suffix is repeated if another suffix matches both those
    `offset` lead bytes and the rest of the window. Each condition defines contiguous
    groups in a sort order (of reversed leads and of suffixes), which avoids pairwise comparisons.
    """
    lead_order = sorted(range(len(reversed_leads)), key=reversed_leads.__getitem__)
    lead_lcps = common_prefix_lengths([reversed_leads[i] for i in lead_order])
    lead_ranks = np.argsort(lead_order)
    before, after = np.zeros((2, len(reversed_leads)), np.int64)
    for offset in range(int(lead_lcps.max()) + 1):
        group_ids = (
            np.cumsum(lcp_lengths < order.window - offset) << 32
            | np.cumsum(lead_lcps < offset)[lead_ranks]
        )
        group_order = np.argsort(group_ids, kind="stable")
        ties = np.flatnonzero(np.diff(group_ids[group_order]) == 0)
        repeated = group_order[np.concatenate([ties, ties + 1])]
        before[repeated] = offset
        after[repeated] = np.maximum(after[repeated], order.window - offset)
    return before, after


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans that share a row key.

    The input and output are 4 x N arrays of row ids, content hashes, starts and ends.
    """
    row_ids, content_hashes, starts, ends = spans[:, np.lexsort(spans[2::-1])]
    row_offsets = np.zeros(len(starts), np.int64)
    row_offsets[run_starts(row_ids, content_hashes)] = 1 << 32
    row_offsets = np.cumsum(row_offsets)
    running_max_end = np.maximum.accumulate(np.concatenate(([0], row_offsets + ends)))
    first_indices = np.flatnonzero(row_offsets + starts > running_max_end[:-1])
    return np.array(
        [
            row_ids[first_indices],
            content_hashes[first_indices],
            starts[first_indices],
            np.maximum.reduceat(ends, first_indices),
        ]
    )
