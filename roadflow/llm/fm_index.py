"""An FM-index over an integer sequence, with batched phrase search.

Based on Ferragina and Manzini, "Opportunistic data structures with applications" (2000). The wavelet tree is stored
level by level, as in Claude, Navarro and Ordóñez, "The wavelet matrix" (2015).
"""

import numpy as np

NO_SYMBOL = -1


class FMIndex:
    """An FM-index over a text of non-negative symbols. The text must end with a unique sentinel symbol."""

    def __init__(self, text: np.ndarray, sample_every: int = 16):
        suffix_array = build_suffix_array(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        is_sampled = suffix_array % sample_every == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and text position of every match. Short rows must be padded with `NO_SYMBOL`."""
        phrase_indices, low, high = self._search_backward(phrases)
        counts = high - low
        rows = np.arange(counts.sum()) + np.repeat(
            low - (np.cumsum(counts) - counts), counts
        )
        return np.repeat(phrase_indices, counts), self._locate(rows)

    def _search_backward(
        self, phrases: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the matching phrases and the suffix array range of each."""
        active = np.arange(len(phrases))
        ranges = np.tile([0, self._preceding.size], (len(phrases), 1))
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[active, column]
            has_symbol = symbols != NO_SYMBOL
            ranges[has_symbol] = self._preceding.sorted_place(
                symbols[has_symbol, None], ranges[has_symbol]
            )
            has_match = ranges[:, 0] < ranges[:, 1]
            active = active[has_match]
            ranges = ranges[has_match]
        return active, ranges[:, 0], ranges[:, 1]

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by applying the LF mapping until a sampled row is reached."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] += self._samples[
                self._sampled.ones_before(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            rows = self._preceding.own_sorted_place(rows[~is_sampled])
            positions[pending] += 1
        return positions


class WaveletTree:
    """A wavelet tree with one bit vector per symbol bit, least significant bit first.

    Each level stably partitions its zeros before its ones, so traversing all levels yields the number of smaller
    symbols plus the symbol's rank. This is the LF mapping used by the FM-index.
    """

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, count all smaller symbols plus its own occurrences before the given position."""
        for level, bit_vector in enumerate(self._levels):
            positions = bit_vector.descend(positions, (symbols >> level) & 1)
        return positions

    def own_sorted_place(self, positions: np.ndarray) -> np.ndarray:
        """Return `sorted_place` for the symbols stored at the given positions."""
        for bit_vector in self._levels:
            positions = bit_vector.descend(positions, bit_vector.get(positions))
        return positions


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones = np.r_[0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64)]
        self._zeros = len(bits) - self._ones[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions >> 6] & _bit_mask(positions)) != 0

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        return self._ones[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & (_bit_mask(positions) - 1)
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level, where zeros precede ones. `bits` selects the zero or one partition."""
        ones = self.ones_before(positions)
        return np.where(bits, self._zeros + ones, positions - ones)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(text)
    n_bits = max(size, int(text.max())).bit_length()
    ranks = text.astype(np.int64)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    prefix_length = 1
    while len(tied):
        starts = suffix_array[tied]
        keys = (ranks[starts] << n_bits) | ranks.take(
            starts + prefix_length, mode="clip"
        )
        keys, starts = _sort_by_key(keys, starts, n_bits)
        is_first = np.r_[True, keys[1:] != keys[:-1]]
        suffix_array[tied] = starts
        ranks[starts] = np.maximum.accumulate(tied * is_first)
        tied = tied.compress(~(is_first & np.r_[is_first[1:], True]))
        prefix_length *= 2
    return suffix_array


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, n_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort `n_bits`-wide values by keys twice as wide. If both fit in one int64, packing is several times faster."""
    if 3 * n_bits < 64:
        packed = np.sort((keys << n_bits) | values)
        return packed >> n_bits, packed & ((1 << n_bits) - 1)
    order = np.argsort(keys)
    return keys[order], values[order]


def _bit_mask(positions: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (positions & 63).astype(np.uint64)
