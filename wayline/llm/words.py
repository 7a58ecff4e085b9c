"""Tokenize a block of texts, using dictionary encoding so each distinct word is processed once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


@dataclass(frozen=True)
class TokenizedBlock:
    """Dictionary-encoded words for a block of texts.

    Word `i` is `distinct[codes[i]]` and belongs to text `rows[i]`. `counts[t]` is the word count of text `t`.
    """

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedBlock:
        """Tokenize texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(non_empty).dictionary_encode()
        rows = np.repeat(
            np.arange(len(texts), dtype=np.int32), word_lists.value_lengths().to_numpy()
        )[non_empty]
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            rows,
            np.bincount(rows, minlength=len(texts)),
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
