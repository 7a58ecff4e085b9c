"""Per-shard computations for an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

N-grams are stored as the columns of an array of word ids, with the earliest word in the first row.
Frequent words have compact ids, and all other (rare) words use their 64-bit hash
as the id, so the vocabulary size is unbounded. Sorted n-grams are grouped by context.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wayline.llm.arrays import find_sorted, lengths_to_offsets, ranges, run_starts
from wayline.llm.words import TokenizedBlock

UNKNOWN, START, END = RESERVED_IDS = range(3)

_PUNCTUATION_PATTERN = r"[[:punct:]]+"
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
_GOLDEN_RATIO = 0.6180339887498949
# Training text has few out-of-vocabulary words, but the text to be scored may have many.
_EXPECTED_OOV_RATE = 0.01
_AGGREGATION_BATCH_SIZE = 2**20
_FREQUENT_ID_BITS = 31


def tokenize_texts(texts: pa.Array) -> TokenizedBlock:
    """Split texts into lowercase words, treating each run of punctuation as a separate token."""
    return TokenizedBlock.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), _PUNCTUATION_PATTERN, r" \0 ")
    )


def is_hashed(ids: np.ndarray) -> np.ndarray:
    """Return a mask of the ids that are hashes rather than indices into the frequent-word list."""
    return ids >> _FREQUENT_ID_BITS != 0


class ShardLayout:
    """Maps words to ids and n-grams to shards. Its size is bounded by the frequent-word list.

    Each frequent word is assigned a shard range proportional to its frequency. An
    n-gram's last context word selects the range, and the preceding word selects the
    shard within it. This spreads a frequent word across many shards while colocating
    all n-grams of order 3 or higher that have the same context. A rare word maps
    to a single shard, its *home shard*.
    """

    def __init__(
        self,
        order: int,
        num_shards: int,
        hashes: np.ndarray,
        counts: np.ndarray,
        texts: int,
        num_rare_words: int = 0,
    ):
        """Build the layout from the `hashes` and `counts` of the frequent words, given in id order."""
        self.order = order
        self.shards = num_shards
        self.unlisted = num_rare_words
        self.size = len(RESERVED_IDS) + len(hashes)
        hash_order = np.argsort(hashes)
        self._hashes = hashes[hash_order]
        self._ids = np.append(hash_order + len(RESERVED_IDS), UNKNOWN).astype(np.int32)
        boundaries = lengths_to_offsets(
            np.concatenate(
                ([1 + int(_EXPECTED_OOV_RATE * counts.sum()), texts, 0], counts)
            )
        )
        self._edges = boundaries * (num_shards / (boundaries[-1] + 1))

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and n-gram for every token and end marker. Texts are left-padded with start markers."""
        tokens = tokenize_texts(texts)
        ids = self._ids_of(tokens.hashes().view(np.int64))
        padded_ids = np.full(
            len(tokens.codes) + len(texts) * self.order, START, ids.dtype
        )
        padded_ids[
            np.arange(len(tokens.codes)) + (tokens.rows + 1) * self.order - 1
        ] = ids[tokens.codes]
        padded_ids[np.cumsum(tokens.counts + self.order) - 1] = END
        target_mask = padded_ids[self.order - 1 :] != START
        ngrams = np.empty((self.order, len(tokens.codes) + len(texts)), ids.dtype)
        for offset in range(self.order):
            ngrams[offset] = padded_ids[offset : offset + len(target_mask)][target_mask]
        return (
            np.repeat(np.arange(len(texts), dtype=np.int32), tokens.counts + 1),
            ngrams,
        )

    def home_of(self, words: np.ndarray) -> np.ndarray:
        return words % self.shards

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        low, high = self._share_of(ngrams[-2])
        preceding_words = ngrams[-3] & 2**_FREQUENT_ID_BITS - 1
        return (low + (high - low) * (preceding_words * _GOLDEN_RATIO % 1)).astype(
            np.int32
        )

    def shards_needing(self, bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return bigram indices and destination shards, one pair per shard in the range of the bigram's first word."""
        first_shards, last_shards = (
            boundary.astype(np.int64) for boundary in self._share_of(bigrams[0])
        )
        return np.repeat(
            np.arange(len(first_shards)), last_shards - first_shards + 1
        ), ranges(first_shards, last_shards - first_shards + 1)

    def _ids_of(self, hashes: np.ndarray) -> np.ndarray:
        ids = self._ids[find_sorted(self._hashes, hashes)]
        # If the frequent-word list covers the vocabulary, all other words have zero counts and can share the UNKNOWN id.
        if not self.unlisted:
            return ids
        return np.where(
            ids != UNKNOWN, ids, np.where(is_hashed(hashes), hashes, ~hashes)
        )

    def _share_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashed = is_hashed(words)
        frequent_ids = np.where(hashed, UNKNOWN, words)
        low = self._edges[frequent_ids]
        high = self._edges[1:][frequent_ids]
        low[hashed] = high[hashed] = self.home_of(words[hashed])
        return low, high


class _DenseWordIndex:
    """Maps the words of the given n-grams to indices below `size`: sorted hashed words first, then frequent words."""

    def __init__(self, ngrams: np.ndarray):
        hashed = is_hashed(ngrams)
        hashes = np.sort(ngrams[hashed])
        self._hashes = hashes[run_starts(hashes)]
        self.size = len(self._hashes) + int(ngrams.max(initial=0, where=~hashed)) + 1

    def of(self, words: np.ndarray) -> np.ndarray:
        """Return the index of each word, or -1 for a hash that is in none of the n-grams."""
        indices = np.add(words, len(self._hashes), dtype=np.int64)
        hashed = is_hashed(words)
        indices[hashed] = find_sorted(self._hashes, words[hashed])
        return indices


def sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return an integer sort key for each n-gram, comparable only within this array. Only equal n-grams share a key."""
    word_index = _DenseWordIndex(ngrams)
    keys = np.zeros(ngrams.shape[1], np.int64)
    for words in ngrams:
        if (int(keys.max(initial=0)) + 1) * word_index.size >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys *= word_index.size
        keys += word_index.of(words)
    return keys


@dataclass(frozen=True)
class NgramCounts:
    """Distinct n-grams in sorted order, with their counts."""

    grams: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray) -> NgramCounts:
        return cls._sum([cls(ngrams, np.ones(ngrams.shape[1], np.int64))])

    @classmethod
    def from_columns(cls, columns: list[np.ndarray]) -> NgramCounts:
        return cls(np.stack(columns[:-1]), columns[-1])

    @classmethod
    def total(cls, tables: Iterable[NgramCounts]) -> NgramCounts:
        """Merge one or more count tables, using memory proportional to the result."""
        pending, num_unmerged = [], 0
        for table in tables:
            pending.append(table)
            num_unmerged += len(table.counts)
            if num_unmerged > max(len(pending[0].counts), _AGGREGATION_BATCH_SIZE):
                pending, num_unmerged = [cls._sum(pending)], 0
        return cls._sum(pending)

    @classmethod
    def _sum(cls, tables: list[NgramCounts]) -> NgramCounts:
        ngrams = np.hstack([table.grams for table in tables])
        sort_order = np.argsort(keys := sort_keys(ngrams))
        starts = run_starts(keys[sort_order])
        counts = np.add.reduceat(
            np.concatenate([table.counts for table in tables])[sort_order], starts
        )
        return cls(ngrams.take(sort_order[starts], axis=1), counts)

    def columns(self, positions: np.ndarray | slice = slice(None)) -> list[np.ndarray]:
        return [column[positions] for column in (*self.grams, self.counts)]

    def continuations(self) -> NgramCounts:
        """Return continuation counts: the number of distinct words preceding each n-gram of the next lower order."""
        return NgramCounts.of(self.grams[1:])


def estimate_discounts(counts_of_counts: Mapping[int, int]) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the number of n-grams seen 1, 2, 3 and 4 times.

    Falls back to fixed discounts if the corpus is too small to give usable estimates.
    """
    histogram = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(histogram[1:]):
        return np.array(_FALLBACK_DISCOUNTS)
    ratio = histogram[1] / (histogram[1] + 2 * histogram[2])
    discounts = [
        count - (count + 1) * ratio * histogram[count + 1] / histogram[count]
        for count in (1, 2, 3)
    ]
    return np.array([0.0, *discounts] if min(discounts) > 0 else _FALLBACK_DISCOUNTS)


class NgramLevel:
    """Probabilities and backoff weights for one order >= 2. `table` must hold all n-grams for each of its contexts."""

    def __init__(self, table: NgramCounts, discounts: np.ndarray):
        starts = run_starts(*table.grams[:-1])
        ngram_discounts = discounts[np.minimum(table.counts, 3)]
        context_totals = np.add.reduceat(table.counts, starts)
        # The trailing entries are the defaults for an unseen n-gram and an unseen context.
        self._own = np.append(
            (table.counts - ngram_discounts)
            / np.repeat(context_totals, np.diff(starts, append=len(ngram_discounts))),
            0.0,
        )
        self._passed_down = np.append(
            np.add.reduceat(ngram_discounts, starts) / context_totals, 1.0
        )
        self._numbering = _DenseWordIndex(table.grams)
        self._prefixes = []
        positions = np.zeros(len(ngram_discounts), np.int64)
        for words in table.grams:
            starts = run_starts(keys := self._extended(positions, words))
            self._prefixes.append(keys[starts])
            positions = np.repeat(
                np.arange(len(starts)), np.diff(starts, append=len(keys))
            )

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probabilities: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each n-gram's last word, interpolated with the next lower order."""
        context_positions = positions = np.zeros(
            len(lower_order_probabilities), np.int64
        )
        for prefixes, words in zip(self._prefixes, ngrams):
            context_positions = positions
            positions = find_sorted(prefixes, self._extended(positions, words))
        return (
            self._own[positions]
            + self._passed_down[context_positions] * lower_order_probabilities
        )

    def _extended(self, positions: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return keys for the prefixes at `positions` followed by `words`. A key is negative if either was not found."""
        return positions << 32 | self._numbering.of(words)
