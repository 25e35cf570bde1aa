"""An FM-index (Ferragina and Manzini, 2000) over one shard of token ids, with vectorized queries."""

import numpy as np

from doorstep.llm.arrays import sizes_to_offsets, find_runs

SUFFIX_SAMPLE_INTERVAL = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be a unique sentinel."""
    suffix_array = np.arange(len(symbols))
    rank = symbols.astype(np.int64)
    tied, prefix_length = np.arange(len(symbols)), 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        order = np.argsort(keys)
        run_starts, run_lengths = find_runs(keys[order])
        suffix_array[tied] = suffixes = suffixes[order]
        rank[suffixes] = np.repeat(tied[run_starts], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        prefix_length = 2 * prefix_length
    return suffix_array


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little"
        ).view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))

    def lookup(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank, the number of set bits before it."""
        words = self._words[positions >> 6]
        mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        return words & mask != 0, self._before[positions >> 6] + np.bitwise_count(
            words & mask - np.uint64(1)
        )


class WaveletTree:
    """A wavelet tree stored level by level, least significant bit first.

    This layout sorts the leaves by symbol, so descending from a position yields the number of smaller symbols plus
    the symbol's rank at that position. This is the LF mapping that backward search needs.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << level) != 0
            left = symbols.compress(~is_set)
            self._levels.append((RankBitVector(is_set), len(left)))
            symbols = np.concatenate([left, symbols.compress(is_set)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map ``positions`` to leaf positions, following ``symbols`` or, by default, the symbols stored there."""
        for level, (bit_vector, num_zeros) in enumerate(self._levels):
            bits, ranks = bit_vector.lookup(positions)
            positions = np.where(
                bits if symbols is None else symbols >> level & 1,
                num_zeros + ranks,
                positions - ranks,
            )
        return positions


class FMIndex:
    """An index of positive ``symbols``: the Burrows-Wheeler transform in a wavelet tree, and a sampled suffix array."""

    def __init__(
        self, symbols: np.ndarray, sample_interval: int = SUFFIX_SAMPLE_INTERVAL
    ):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        is_sampled = suffix_array % sample_interval == 0
        self._size = len(terminated)
        self._transform = WaveletTree(terminated[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array row and the match count of each pattern ``symbols[start:start + length]``."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        for step in range(lengths.max(initial=0)):
            active = np.flatnonzero((lengths > step) & (low < high))
            step_symbols = symbols[starts[active] + lengths[active] - step - 1]
            low[active], high[active] = self._transform.descend(
                np.stack([low[active], high[active]]), step_symbols
            )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by stepping back to the nearest sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled, sample_indices = self._sampled.lookup(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.descend(rows[~is_sampled])
            steps = steps + 1
        return positions
