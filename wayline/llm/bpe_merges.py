"""Vectorized byte-pair merging of many pieces at once, using padded NumPy matrices.

A token's id is its rank. Two adjacent tokens merge if their concatenated bytes are in the vocabulary.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np

from wayline.llm.arrays import group_indices_by_value, fibonacci_hash

NO_MERGE = np.iinfo(np.int32).max

_PADDING = -1
_EMPTY_SLOT = np.iinfo(np.int64).min
# A row needs one iteration per merge, so the cost is quadratic in the matrix width. Longer pieces use a heap.
_WIDTHS = np.array([2, 4, 6, 8, 10, 12, 16, 20, 24, 32, 48, 64, 96, 128, 192, 256])
_CELLS_PER_MATRIX = 2**18


class PairTable:
    """An open-addressing hash table that maps a pair of token ids to the id of the merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        entries = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        keys, merged_ids = np.array(entries, np.int64).reshape(-1, 2).T
        self._bits = (4 * len(entries) + 1).bit_length()
        self._keys = np.full(1 << self._bits, _EMPTY_SLOT)
        self._merged = np.full(1 << self._bits, NO_MERGE, np.int32)
        for slot, key, rank in zip(
            fibonacci_hash(keys, self._bits).tolist(),
            keys.tolist(),
            merged_ids.tolist(),
        ):
            while self._keys[slot] != _EMPTY_SLOT:
                slot = (slot + 1) % len(self._keys)
            self._keys[slot], self._merged[slot] = key, rank

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or `NO_MERGE` if there is none."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = fibonacci_hash(keys, self._bits)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[
                (stored_keys != keys[pending]) & (stored_keys != _EMPTY_SLOT)
            ]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._merged[slots].reshape(left.shape)


def merge_pieces(
    pair_table: PairTable, ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to each piece of `ids`, as delimited by consecutive offsets.

    Returns an array shaped like `ids`, with each piece's tokens starting at its offset, and the token count per piece.
    """
    tokens, counts = ids.copy(), np.diff(offsets)
    for bucket, piece_indices in group_indices_by_value(
        np.searchsorted(_WIDTHS, counts)
    ):
        if bucket == len(_WIDTHS):
            for piece in piece_indices:
                merged = _merge_long_piece(
                    pair_table, ids[offsets[piece] : offsets[piece + 1]]
                )
                tokens[offsets[piece] : offsets[piece] + len(merged)], counts[piece] = (
                    merged,
                    len(merged),
                )
            continue
        columns = np.arange(_WIDTHS[bucket])
        for rows in np.array_split(
            piece_indices, -(-len(piece_indices) * len(columns) // _CELLS_PER_MATRIX)
        ):
            positions = offsets[rows, None] + columns
            padded = np.where(
                columns < counts[rows, None], ids.take(positions, mode="clip"), _PADDING
            )
            matrix = _merge_padded_batch(pair_table, padded)
            is_token = matrix != _PADDING
            tokens[positions[is_token]], counts[rows] = matrix[is_token], is_token.sum(
                axis=1
            )
    return tokens, counts


def _merge_padded_batch(pair_table: PairTable, padded: np.ndarray) -> np.ndarray:
    """Repeatedly merge each row's leftmost lowest-rank pair and compact the row, skipping finished rows."""
    result, pending = np.full_like(padded, _PADDING), np.arange(len(padded))
    # Pad one column on each side so that every merged token has two neighbours.
    ids = np.pad(padded, ((0, 0), (1, 1)), constant_values=_PADDING)
    ranks = pair_table.merged(ids[:, :-1], ids[:, 1:])
    while len(pending):
        pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(pos)), pos]
        can_merge = min_ranks != NO_MERGE
        result[pending[~can_merge], : ids.shape[1] - 2] = ids[~can_merge, 1:-1]
        pending, ids, ranks, pos, min_ranks = (
            values[can_merge] for values in (pending, ids, ranks, pos, min_ranks)
        )
        rows = np.arange(len(pos))
        is_prefix = np.arange(ids.shape[1] - 1) < pos[:, None]
        ids = np.where(is_prefix, ids[:, :-1], ids[:, 1:])
        ranks = np.where(is_prefix[:, :-1], ranks[:, :-1], ranks[:, 1:])
        ids[rows, pos] = min_ranks
        ranks[rows, pos - 1] = pair_table.merged(ids[rows, pos - 1], min_ranks)
        ranks[rows, pos] = pair_table.merged(min_ranks, ids[rows, pos + 1])
    return result


def _merge_long_piece(pair_table: PairTable, piece: np.ndarray) -> list[int]:
    """Merge one long piece using a linked list and a heap, in the same order as `_merge_padded_batch`."""
    ids = [_PADDING, *piece.tolist(), _PADDING]
    ranks = [
        NO_MERGE,
        *pair_table.merged(piece[:-1], piece[1:]).tolist(),
        NO_MERGE,
        NO_MERGE,
    ]
    prev_pos = list(range(-1, len(ids) - 1))
    next_pos = list(range(1, len(ids) + 1))
    heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != NO_MERGE)
    rank_cache: dict[tuple[int, int], int] = {}
    while heap:
        rank, pos = heapq.heappop(heap)
        if ranks[pos] != rank:
            continue
        removed_pos = next_pos[pos]
        ids[pos], ids[removed_pos], ranks[removed_pos] = rank, _PADDING, NO_MERGE
        next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
        for left in prev_pos[pos], pos:
            if (pair := (ids[left], ids[next_pos[left]])) not in rank_cache:
                rank_cache[pair] = int(pair_table.merged(*np.array(pair)[:, None])[0])
            ranks[left] = rank_cache[pair]
            if ranks[left] != NO_MERGE:
                heapq.heappush(heap, (ranks[left], left))
    return [token for token in ids if token != _PADDING]
