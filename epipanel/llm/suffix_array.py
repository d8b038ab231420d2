"""Suffix array for a single corpus shard, with vectorized search over many query suffixes."""

import numpy as np

from epipanel.llm.ragged import run_start_mask

ABSENT = -1


class SuffixArray:
    """Suffix array built by prefix doubling. ``order`` holds the suffixes sorted by their first ``depth`` symbols.

    Each document in ``symbols`` must end with a unique sentinel, so matches never cross document boundaries.
    """

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self.symbols = symbols
        self.order = np.arange(len(symbols))
        self._ranks: list[np.ndarray] = []
        indices = self.order.copy()
        suffixes = self.order.copy()
        keys = symbols
        rank = np.empty(len(symbols), np.int32)
        for level in range(max(depth - 1, 0).bit_length() + 1):
            sort_order = np.argsort(keys)
            suffixes = suffixes[sort_order]
            is_run_start = run_start_mask(keys[sort_order])
            self.order[indices] = suffixes
            rank = rank.copy()
            rank[suffixes] = np.maximum.accumulate(indices * is_run_start)
            self._ranks.append(rank)
            # Only suffixes that are still tied are sorted again.
            tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
            if not len(tied):
                break
            indices, suffixes = indices[tied], suffixes[tied]
            keys = rank[suffixes].astype(np.int64) << 32 | rank[suffixes + (1 << level)]

    def narrow(
        self,
        low: np.ndarray,
        high: np.ndarray,
        match_length: np.ndarray,
        level: int,
        block_rank: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow intervals with a common prefix of ``match_length`` symbols to the suffixes that continue with a block.

        A block is ``2 ** level`` symbols, identified by ``block_rank``: the suffix array index of the
        first suffix that starts with it.
        """
        rank = self._ranks[min(level, len(self._ranks) - 1)]

        def lower_bound(target: np.ndarray, low: np.ndarray) -> np.ndarray:
            low, end = low.copy(), high.copy()
            while len(active := np.flatnonzero(low < end)):
                middle = (low[active] + end[active]) >> 1
                is_below = (
                    rank[self.order[middle] + match_length[active]] < target[active]
                )
                low[active[is_below]] = middle[is_below] + 1
                end[active[~is_below]] = middle[~is_below]
            return low

        start = lower_bound(block_rank, low)
        return start, lower_bound(block_rank + 1, start)


class SuffixSearch:
    """Binary search of a suffix array for the suffixes of ``query``, which must end with a sentinel not in the shard.

    Matches are extended in blocks of 1, 2, 4, ... symbols, so even long matches need few searches.
    """

    def __init__(self, shard: SuffixArray, query: np.ndarray) -> None:
        self.shard = shard
        self._blocks: list[np.ndarray] = []
        first_symbols = shard.symbols[shard.order]
        low, high = (
            np.searchsorted(first_symbols, query, side) for side in ("left", "right")
        )
        positions = np.arange(len(query))
        while (found := low < high).any():
            level = len(self._blocks)
            block_ranks = np.full(len(query), ABSENT, np.int32)
            positions, low, high = positions[found], low[found], high[found]
            block_ranks[positions] = low
            self._blocks.append(block_ranks)
            next_ranks = block_ranks[positions + (1 << level)]
            positions, low, high, next_ranks = (
                values[next_ranks != ABSENT]
                for values in (positions, low, high, next_ranks)
            )
            low, high = shard.narrow(
                low, high, np.full(len(positions), 1 << level), level, next_ranks
            )

    def longest(
        self, positions: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the length and suffix array interval of the longest match at each query position, up to ``max_lengths``."""
        length = np.zeros(len(positions), np.int64)
        low = np.zeros(len(positions), np.int64)
        high = np.full(len(positions), len(self.shard.order))
        for level, block_ranks in reversed(list(enumerate(self._blocks))):
            block_rank = block_ranks[positions + length]
            active = np.flatnonzero(
                (block_rank != ABSENT) & (length + (1 << level) <= max_lengths)
            )
            start, end = self.shard.narrow(
                low[active], high[active], length[active], level, block_rank[active]
            )
            found = start < end
            low[active[found]], high[active[found]] = start[found], end[found]
            length[active[found]] += 1 << level
        return length, low, high
