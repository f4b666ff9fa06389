"""A compressed index of word sequences that tracks which documents contain them.

This is an FM-index (Ferragina and Manzini, 2000) with its Burrows-Wheeler transform stored in a wavelet tree. A second
wavelet tree over the document array gives the earliest document of any match (Gagie, Navarro and Puglisi, 2012).
Neither the text nor its suffix array is stored. All queries are vectorised over a batch of patterns.
"""

import numpy as np

from footfall.llm.ragged import sizes_to_offsets, owners, run_start_mask

# Sentinel that terminates each sequence. In a pattern, it represents an out-of-vocabulary word.
ABSENT = 0


class WaveletTree:
    """A sequence of small integers, compressed to roughly its entropy.

    Each node splits its symbol range at the frequency-weighted median and stores one bit per occurrence.
    ``below[s]`` is the number of symbols smaller than ``s``.
    """

    def __init__(self, symbols: np.ndarray):
        self.below = offsets = sizes_to_offsets(np.bincount(symbols, minlength=2))
        low = np.array([0])
        high = np.array([len(offsets) - 1])
        levels, n_nodes = [], 0
        while len(low):
            sizes = offsets[high] - offsets[low]
            split = np.searchsorted(offsets, offsets[low] + sizes // 2).clip(
                low + 1, high - 1
            )
            go_right = symbols >= np.repeat(split.astype(symbols.dtype), sizes)
            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            internal = high - low > 1
            n_nodes = n_nodes + len(split)
            # Encode each leaf as the bitwise complement of its symbol.
            children = (
                np.where(internal, n_nodes + np.cumsum(internal) - 1, ~low)
                .reshape(2, -1)
                .T.ravel()
            )
            levels.append((go_right, sizes, split, children))
            symbols = np.concatenate(
                [symbols.compress(~go_right), symbols.compress(go_right)]
            )
            symbols = symbols[np.repeat(internal, offsets[high] - offsets[low])]
            low = low[internal]
            high = high[internal]

        bits, sizes, self._split, self._children = map(np.concatenate, zip(*levels))
        self._bits = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<i8")
        self._ones_before = sizes_to_offsets(
            np.bitwise_count(self._bits.view(np.uint64))
        ).astype(np.uint32)
        self._start = sizes_to_offsets(sizes)
        self._ones_at_start = self._ones(self._start)

    def bits_per_symbol(self) -> float:
        """Return the bit vector's size in bits per symbol, excluding the precomputed rank counts."""
        return 8 * self._bits.nbytes / max(1, self.below[-1])

    def rank(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its lower and upper bound, given as the two rows of ``bounds``."""
        return self._descend(bounds, symbols)[1]

    def smallest(self, bounds: np.ndarray) -> np.ndarray:
        """Return the smallest symbol in each range of ``bounds``. Ranges must be non-empty."""
        return self._descend(bounds)[0]

    def _ones(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        ones_in_word = np.bitwise_count(
            self._bits.take(word_idx) & (1 << (positions & 63)) - 1
        )
        return self._ones_before.take(word_idx) + ones_in_word

    def _descend(
        self, bounds: np.ndarray, symbols: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Descend to each symbol's leaf (by default the leftmost in range) and return the leaves and their bounds."""
        leaves = np.empty(bounds.shape[1], np.int64)
        leaf_bounds = np.empty_like(bounds)
        active = np.arange(len(leaves))
        node = np.zeros(len(leaves), np.int64)
        while len(active):
            ones = self._ones(
                bounds + self._start.take(node)
            ) - self._ones_at_start.take(node)
            zeros = bounds - ones
            go_right = (
                zeros[0] == zeros[1]
                if symbols is None
                else symbols.take(active) >= self._split.take(node)
            )
            bounds = np.where(go_right, ones, zeros)
            node = self._children.take(2 * node + go_right)
            if len(at_leaf := (node < 0).nonzero()[0]):
                finished = active.take(at_leaf)
                remaining = (node >= 0).nonzero()[0]
                leaves[finished] = ~node.take(at_leaf)
                leaf_bounds[0, finished], leaf_bounds[1, finished] = bounds.take(
                    at_leaf, axis=1
                )
                active = active.take(remaining)
                node = node.take(remaining)
                bounds = bounds.take(remaining, axis=1)
        return leaves, leaf_bounds


class FmIndex:
    """An index over concatenated sequences of positive ``symbols``, given each sequence's size and document id."""

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray, doc_ids: np.ndarray):
        text = np.insert(symbols.astype(np.int32), np.cumsum(sizes), ABSENT)
        suffix_array = _build_suffix_array(text)
        self._doc_ids, doc_ranks = np.unique(doc_ids, return_inverse=True)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._documents = WaveletTree(
            doc_ranks.astype(np.int32)[owners(sizes + 1)[suffix_array]]
        )
        # Each symbol's range and earliest document are precomputed, so the first search step needs no tree traversal.
        self._earliest = np.full(len(self._preceding.below) - 1, len(self._doc_ids))
        np.minimum.at(self._earliest, symbols, np.repeat(doc_ranks, sizes))

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        doc_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest suffix of each ``symbols[start:stop]`` found in a document with a lower id.

        Backward search extends a match one symbol at a time, narrowing the range of suffixes that begin with it.
        """
        n_earlier_docs = np.searchsorted(self._doc_ids, doc_ids)
        has_match = (stops > starts) & (
            self._earliest[symbols[stops - 1]] < n_earlier_docs
        )
        match_starts = stops - has_match
        active = np.flatnonzero(has_match)
        bounds = self._preceding.below[
            symbols[match_starts[active]] + np.array([[0], [1]])
        ]
        while len(active):
            can_extend = (match_starts[active] > starts[active]) & (
                symbols[match_starts[active] - 1] != ABSENT
            )
            active = active[can_extend]
            bounds = bounds.compress(can_extend, axis=1)
            symbol = symbols[match_starts[active] - 1]
            prev_counts = bounds[1] - bounds[0]
            bounds = self._preceding.below[symbol] + self._preceding.rank(
                symbol, bounds
            )
            found = bounds[1] > bounds[0]
            # Only recheck ranges that narrowed: an unchanged occurrence count means the same documents still match.
            narrowed = np.flatnonzero(found & (bounds[1] - bounds[0] < prev_counts))
            found[narrowed] = (
                self._documents.smallest(bounds.take(narrowed, axis=1))
                < n_earlier_docs[active[narrowed]]
            )
            active = active[found]
            bounds = bounds.compress(found, axis=1)
            match_starts[active] -= 1
        return stops - match_starts


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Sentinels get unique ranks, so short sequences need few passes."""
    is_sentinel = text == ABSENT
    rank = np.where(
        is_sentinel, np.cumsum(is_sentinel), text.astype(np.int64) + is_sentinel.sum()
    )
    prefix_len = 1
    while True:
        keys = rank << 32
        keys[:-prefix_len] |= rank[prefix_len:]
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys[order])
        if is_run_start.all():
            return order
        rank[order], prefix_len = np.cumsum(is_run_start), 2 * prefix_len
