"""Front coding for sorted string runs, and a k-way merge using a longest common prefix (LCP) loser tree.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from wayline.llm.arrays import lengths_to_offsets

_COMPARISON_BATCH_SIZE = 8192
_EXHAUSTED = (b"", -1)


def common_prefix_lengths(strings: Sequence[bytes]) -> np.ndarray:
    """Return the LCP length, in bytes, of each string and its predecessor."""
    lcps = np.zeros(len(strings), np.int32)
    for start in range(0, len(strings) - 1, _COMPARISON_BATCH_SIZE):
        batch = strings[start : start + _COMPARISON_BATCH_SIZE + 1]
        lengths = np.fromiter(map(len, batch), np.int32, len(batch))
        matrix = (
            np.array(batch, f"S{lengths.max() + 1}")
            .view(np.uint8)
            .reshape(len(batch), -1)
        )
        mismatches = matrix[1:] != matrix[:-1]
        mismatches[
            np.arange(len(mismatches)), np.minimum(lengths[1:], lengths[:-1])
        ] = True
        lcps[start + 1 : start + len(batch)] = mismatches.argmax(axis=1)
    return lcps


def front_encode(strings: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode sorted strings as LCP lengths, suffix lengths and concatenated suffix bytes."""
    lcps = common_prefix_lengths(strings)
    suffixes = [string[lcp:] for string, lcp in zip(strings, lcps.tolist())]
    return (
        lcps,
        np.fromiter(map(len, suffixes), np.int32, len(suffixes)),
        np.frombuffer(b"".join(suffixes), np.uint8),
    )


def front_decode(
    lcps: np.ndarray, suffix_lengths: np.ndarray, suffixes: np.ndarray
) -> Iterator[tuple[bytes, int]]:
    """Decode a front-coded run, yielding each string and its LCP length with its predecessor."""
    string, data = b"", memoryview(suffixes)
    for lcp, (start, end) in zip(
        lcps.tolist(), pairwise(lengths_to_offsets(suffix_lengths).tolist())
    ):
        string = string[:lcp] + data[start:end]
        yield string, lcp


def merge_runs(
    runs: Sequence[Iterator[tuple[bytes, int]]],
) -> Iterator[tuple[int, int]]:
    """Merge decoded runs in sorted order, yielding each string's run index and LCP length with the previous output.

    Each node stores the loser of its comparison and the loser's LCP length with
    the winner. Of two strings that both follow the last output, the one with the
    longer LCP with that output is smaller. Bytes are compared only when the LCP
    lengths tie, starting from that offset.
    """
    num_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    heads = [b""] * num_leaves
    losers = [-1] * num_leaves
    loser_lcps = [0] * num_leaves

    def sift_up(run: int, known: int) -> tuple[int, int] | None:
        """Sift a run's head, with LCP length `known`, to the root. During initialization, stop at the first empty node."""
        node = (num_leaves + run) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run < 0:
                losers[node], loser_lcps[node] = run, known
                return None
            if other_lcp > known:
                losers[node], loser_lcps[node], run, known = (
                    run,
                    known,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == known >= 0:
                loser_lcps[node], other_wins = _compare_from(
                    heads[other_run], heads[run], known
                )
                if other_wins:
                    losers[node], run = run, other_run
            node >>= 1
        return run, known

    for run in range(num_leaves):
        heads[run], lcp = next(runs[run], _EXHAUSTED) if run < len(runs) else _EXHAUSTED
        winner = sift_up(run, lcp)
    while winner[1] >= 0:
        yield winner
        run = winner[0]
        heads[run], lcp = next(runs[run], _EXHAUSTED)
        winner = sift_up(run, lcp)


def _compare_from(first: bytes, second: bytes, known: int) -> tuple[int, bool]:
    """Return the LCP length of two strings that share `known` leading bytes, and whether `first` is smaller."""
    end = min(len(first), len(second))
    if known < end and first[known] != second[known]:
        return known, first[known] < second[known]
    left = int.from_bytes(first[known:end], "big")
    right = int.from_bytes(second[known:end], "big")
    if left == right:
        return end, len(first) < len(second)
    return end - ((left ^ right).bit_length() + 7) // 8, left < right
