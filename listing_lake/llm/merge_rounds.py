"""Vectorized byte-pair encoding (BPE) of many words, merging in rounds over a flat symbol array."""

from collections.abc import Sequence

import numpy as np

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules, given as (left, right, merged) ids in rank order.

    Each round looks up new adjacent pairs by binary search in the sorted pair keys, and merges the
    lowest-ranked pair of each word. Words with no remaining merges are removed from the array.

    ``reach`` is the maximum token length in symbols. A merge can only be preempted by a token built
    from a lower-ranked pair, so a pair only needs the lowest rank within that distance. A word of
    a million characters therefore takes a few hundred rounds, rather than one per distinct rank.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]], reach: int):
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merged), dtype=np.int32)
        token_ranks = np.full(np.max([left, right, merged], initial=0) + 1, -1)
        np.maximum.at(token_ranks, merged, ranks)
        keys = left << 32 | right
        if (np.maximum(token_ranks[left], token_ranks[right]) > ranks).any() or len(
            set(keys)
        ) < len(keys):
            raise ValueError(
                "each merge must come once, and after those that make its parts"
            )
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], _NO_MERGE)
        self._merged = merged[order]
        self._reach = reach

    def apply(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until none remain, and return the resulting symbols and their word ids.

        ``word_ids`` maps each symbol to its word, and is ascending in both input and output.
        """
        symbols = symbols.astype(np.int64)
        finished = [(symbols[:0], word_ids[:0])]
        slots = np.empty(len(symbols), np.int32)
        changed = np.arange(len(symbols))
        while len(symbols):
            slots[changed] = self._slots_of_pairs(symbols, word_ids, changed)
            ranks = self._ranks[slots]
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            lengths = np.diff(starts, append=len(word_ids))
            is_active = np.repeat(
                np.minimum.reduceat(ranks, starts) < _NO_MERGE, lengths
            )
            finished.append((symbols[~is_active], word_ids[~is_active]))

            merge_pos = _select_non_overlapping_merges(
                ranks, self._is_lowest_nearby(ranks, starts, lengths)
            )
            symbols[merge_pos], is_active[merge_pos + 1] = (
                self._merged[slots[merge_pos]],
                False,
            )
            slots[merge_pos] = slots[merge_pos - 1] = -1
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            slots = slots[is_active]
            changed = np.flatnonzero(slots < 0)
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order].astype(np.int32), word_ids[order]

    def _slots_of_pairs(
        self, symbols: np.ndarray, word_ids: np.ndarray, pos: np.ndarray
    ) -> np.ndarray:
        """Look up the key index of each pair starting at ``pos``; the last slot means no merge."""
        next_pos = np.minimum(pos + 1, len(symbols) - 1)
        keys = symbols[pos] << 32 | symbols[next_pos]
        slots = np.searchsorted(self._keys, keys)
        is_merge = (
            (self._keys[slots] == keys)
            & (word_ids[pos] == word_ids[next_pos])
            & (pos < next_pos)
        )
        return np.where(is_merge, slots, len(self._keys) - 1)

    def _is_lowest_nearby(
        self, ranks: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Flag mergeable pairs with the lowest rank across their own and adjacent chunks.

        Each word is split into chunks of ``reach`` symbols.
        """
        position = np.arange(len(ranks)) - np.repeat(starts, lengths)
        chunk_starts = np.flatnonzero(position % self._reach == 0)
        chunk_min = np.minimum.reduceat(ranks, chunk_starts)
        window_min = chunk_min.copy()
        non_initial = np.flatnonzero(position[chunk_starts])
        window_min[non_initial] = np.minimum(
            window_min[non_initial], chunk_min[non_initial - 1]
        )
        window_min[non_initial - 1] = np.minimum(
            window_min[non_initial - 1], chunk_min[non_initial]
        )
        local_min = np.repeat(window_min, np.diff(chunk_starts, append=len(ranks)))
        return (ranks == local_min) & (ranks < _NO_MERGE)


def _select_non_overlapping_merges(
    ranks: np.ndarray, is_eligible: np.ndarray
) -> np.ndarray:
    """Return the positions to merge.

    A run of identical symbols is paired from left to right, once its first pair is eligible.
    """
    candidates = np.flatnonzero(is_eligible)
    run_offsets = np.flatnonzero(np.diff(ranks, prepend=-1))
    run_start = run_offsets[np.searchsorted(run_offsets, candidates, side="right") - 1]
    return candidates[is_eligible[run_start] & ((candidates - run_start) % 2 == 0)]
