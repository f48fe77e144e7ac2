"""Weighted sets of word shingles and the probability Jaccard similarity between them.

See Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability
Distributions", 2018. If no shingle repeats within a text, this equals plain Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# The text-by-shingle matrix is built in batches of this many cells.
_CELLS_PER_BATCH = 1 << 21

WeightedSet = tuple[np.ndarray, np.ndarray]


def mix64(bits: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 finalizer."""
    bits = (bits ^ (bits >> 30)) * _MIX_MULTIPLIERS[0]
    bits = (bits ^ (bits >> 27)) * _MIX_MULTIPLIERS[1]
    return bits ^ (bits >> 31)


@dataclass(frozen=True)
class Shingles:
    """The sorted, distinct shingle hashes of each text in a batch, stored in one flat array.

    A shingle's weight is its relative frequency within its text. Text ``i`` occupies the slice
    from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Lowercase and shingle texts. A text with fewer than ``width`` words gets one shingle."""
        word_hashes, text_indices = _word_hashes(texts)
        word_counts = np.bincount(text_indices, minlength=len(texts))

        # Pad each text with ``width`` zeros so that no shingle crosses into the next text.
        padded = np.zeros(len(word_hashes) + width * (len(texts) + 1), np.uint64)
        padded[np.arange(len(word_hashes)) + width * text_indices] = word_hashes
        window_hashes = np.zeros(len(padded) - width, np.uint64)
        for shift in range(width):
            window_hashes = (
                window_hashes * GOLDEN_GAMMA
                + padded[shift : shift + len(window_hashes)]
            )

        sizes = np.maximum(1, word_counts - width + 1)
        bounds = np.append(0, np.cumsum(sizes))
        text_starts = np.cumsum(word_counts + width) - (word_counts + width)
        hashes = mix64(
            window_hashes[
                np.arange(bounds[-1]) + np.repeat(text_starts - bounds[:-1], sizes)
            ]
        )
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_first = np.append(True, hashes[1:] != hashes[:-1])
        is_first[bounds[:-1]] = True
        first_indices = np.flatnonzero(is_first)
        counts = np.diff(first_indices, append=len(hashes))
        bounds = np.searchsorted(first_indices, bounds)
        return cls(
            hashes[first_indices], counts / np.repeat(sizes, np.diff(bounds)), bounds
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, text: int) -> WeightedSet:
        text_slice = slice(self.bounds[text], self.bounds[text + 1])
        return self.hashes[text_slice], self.weights[text_slice]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each shingle belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and the text index of every word, in order."""
    word_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )
    indices = words.indices.to_numpy()
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[indices]
    return (
        vocab_hashes[indices[is_word]],
        word_lists.value_parent_indices().to_numpy()[is_word],
    )


def probability_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Return the sum over shared shingles i of 1 / sum_j max(x[j] / x[i], y[j] / y[i])."""
    (left_hashes, x), (right_hashes, y) = left, right
    positions = np.searchsorted(right_hashes, left_hashes).clip(
        max=len(right_hashes) - 1
    )
    is_shared = right_hashes[positions] == left_hashes
    x, y = x[is_shared], y[positions[is_shared]]
    # After sorting by x / y, the maximum is the y term for j <= i and the x term for j > i.
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix_sum = 1 - np.cumsum(x)
    y_prefix_sum = 1 - y.sum() + np.cumsum(y)
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


def similarity_ceilings(shingles: Shingles) -> np.ndarray:
    """Return upper bounds on pairwise text similarity, exact when the weights are uniform.

    If the shared shingles have total weights a and b in two texts, the bound is 1 / (1/a + 1/b - 1).
    """
    order = np.argsort(shingles.hashes)
    hashes = shingles.hashes[order]
    is_duplicate = np.append(False, hashes[1:] == hashes[:-1])
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    col_indices = np.cumsum(~is_duplicate[is_shared]) - 1
    text_indices = shingles.owners()[order[is_shared]]
    weights = shingles.weights[order[is_shared]]

    overlap = np.zeros((len(shingles), len(shingles)))
    num_cols = col_indices.max(initial=-1) + 1
    batch_size = max(1, _CELLS_PER_BATCH // len(shingles))
    for start in range(0, num_cols, batch_size):
        cells = slice(*np.searchsorted(col_indices, [start, start + batch_size]))
        matrix = np.zeros((len(shingles), min(batch_size, num_cols - start)))
        matrix[text_indices[cells], col_indices[cells] - start] = weights[cells]
        overlap += matrix @ np.sign(matrix).T
    product = overlap * overlap.T
    return np.divide(
        product,
        overlap + overlap.T - product,
        out=np.zeros_like(product),
        where=product > 0,
    )
