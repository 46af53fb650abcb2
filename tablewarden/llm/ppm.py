"""Byte-level prediction by partial matching (PPM), with escape method C and exclusion (Moffat, 1990).

An n-gram is a byte and its preceding context, packed into an integer with the most recent byte in the
lowest bits. A right shift drops that byte and leaves its context, and a mask shortens the context.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tablewarden.llm.arrays import sliding_uint64_view, run_start_mask, runs
from tablewarden.llm.texts import Texts

MAX_ORDER = 6
ALPHABET_SIZE = 256


def byte_ngrams(texts: Texts, order: int) -> np.ndarray:
    """Return one n-gram per byte, with ``order`` bytes of context. Each text is treated as left-padded with spaces."""
    padded = np.concatenate([np.zeros(8, np.uint8), texts.data[: texts.size]])
    ngrams = (sliding_uint64_view(padded, ">")[1:] & _low_byte_mask(order + 1)).view(
        np.int64
    )
    spaces = int.from_bytes(b" " * (order + 1))
    for offset in range(order):
        positions = texts.bounds[:-1][texts.lengths > offset] + offset
        text_mask = _low_byte_mask(offset + 1)
        ngrams[positions] = ngrams[positions] & text_mask | spaces & ~text_mask
    return ngrams


class _TrieLevel(NamedTuple):
    """The trie nodes at one depth, indexed by sorted keys instead of child pointers."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    symbols: np.ndarray
    # Total count of each context's symbols in its parent context, where they are excluded after an escape.
    excluded: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """Immutable next-byte counts per context, for all orders from 0 up."""

    levels: list[_TrieLevel]

    @classmethod
    def from_counts(
        cls, ngrams: np.ndarray, counts: np.ndarray, order: int
    ) -> "ContextTree":
        """Build the tree from highest-order n-gram counts (at least one), aggregating them for the lower orders."""
        levels: list[_TrieLevel] = []
        for depth in range(order + 1):
            keys, inverse = np.unique(
                ngrams & _low_byte_mask(depth + 1), return_inverse=True
            )
            freqs = np.bincount(inverse, counts)
            run_starts, n_symbols = runs(run_start_mask(keys >> 8))
            parent_freqs = (
                levels[-1].counts[
                    np.searchsorted(levels[-1].grams, keys & _low_byte_mask(depth))
                ]
                if depth
                else freqs
            )
            totals = np.add.reduceat(freqs, run_starts)
            excluded = np.add.reduceat(parent_freqs, run_starts)
            levels.append(
                _TrieLevel(
                    keys, freqs, keys[run_starts] >> 8, totals, n_symbols, excluded
                )
            )
        return cls(levels)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the ideal code length in bits for the last byte of each n-gram.

        Coding starts at the longest known context. If the byte is unseen there, the coder emits an escape,
        whose count is the context's number of distinct symbols, and backs off to the next shorter context
        with those symbols excluded.
        """
        probs = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.ones(len(ngrams), bool)
        for depth, level in reversed(list(enumerate(self.levels))):
            pending_idx = np.flatnonzero(pending)
            keys = ngrams[pending_idx] & _low_byte_mask(depth + 1)
            nodes, context_found = _search_sorted_keys(level.contexts, keys >> 8)
            pending_idx = pending_idx[context_found]
            keys = keys[context_found]
            nodes = nodes[context_found]
            leaves, ngram_found = _search_sorted_keys(level.grams, keys)
            denominator = (
                level.totals[nodes] - excluded[pending_idx] + level.symbols[nodes]
            )
            probs[pending_idx] *= (
                np.where(ngram_found, level.counts[leaves], level.symbols[nodes])
                / denominator
            )
            excluded[pending_idx] = level.excluded[nodes]
            pending[pending_idx[ngram_found]] = False
        probs[pending] /= max(1, ALPHABET_SIZE - len(self.levels[0].grams))
        return -np.log2(probs)


def _low_byte_mask(byte_count: int) -> int:
    return (1 << 8 * byte_count) - 1


def _search_sorted_keys(
    keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    return indices, keys[indices] == lookup_keys
