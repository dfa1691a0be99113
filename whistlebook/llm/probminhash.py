"""Weighted shingles, their probability Jaccard similarity, and the ProbMinHash signatures that estimate it.

For weights x and y the similarity is the sum, over shared shingles i, of 1 / sum_j max(x_j / x_i, y_j / y_i)
(Moulton and Jiang, 2018). If no shingle repeats within a text, this reduces to the standard Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from whistlebook.llm.batches import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    hash_to_uniform,
)
from whistlebook.llm.words import WordBatch

# Allow for floating-point error in weight sums: a similarity within this tolerance of a threshold meets it.
_ROUNDING_TOLERANCE = 1e-9
_CELLS_PER_MATRIX = 1 << 21


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text in a batch, as 64-bit hashes weighted by their frequency in that text.

    The hashes of text i are stored in ascending order between `offsets[i]` and `offsets[i + 1]`.
    """

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Build shingles of `width` consecutive words. A shorter text has one shingle, or none if it has no words."""
        word_batch = WordBatch.of(texts)
        encoded = word_batch.words.dictionary_encode()
        unique_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )

        # Zero-pad each text so that a short text's only shingle does not extend into the next text.
        padded = np.insert(
            word_hashes[encoded.indices.to_numpy()],
            np.repeat(word_batch.offsets[1:], width),
            0,
        )
        window_hashes = padded.copy()
        for offset in range(1, width):
            window_hashes *= GOLDEN_GAMMA
            window_hashes[:-offset] += padded[offset:]
        n_words = np.diff(word_batch.offsets)
        n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
        hashes = mix64(
            window_hashes[
                concat_ranges(sizes_to_offsets(n_words + width)[:-1], n_shingles)
            ]
        )

        text_offsets = sizes_to_offsets(n_shingles)
        for start, end in pairwise(text_offsets.tolist()):
            hashes[start:end].sort()
        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[text_offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            hashes[run_starts[:-1]],
            np.diff(run_starts),
            np.searchsorted(run_starts, text_offsets),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        """Return the index of the text that each shingle belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def signatures(self, size: int) -> np.ndarray:
        """Return a signature of `size` shingle hashes per text. The chance that a slot matches equals the similarity.

        Implements ProbMinHash1a (Ertl, 2020). Each shingle generates arrivals at random slots by a Poisson process
        whose rate is its weight, and each slot keeps its earliest arrival. A shingle stops once its arrival time
        exceeds every slot's minimum for its text, which in a long text takes one draw rather than `size` draws.
        """
        min_times = np.full(len(self) * size, np.inf)
        signatures = np.zeros(len(self) * size, np.uint64)
        hashes, rates, text_ids, elapsed = (
            self.hashes,
            self.weights,
            self.owners(),
            np.zeros(len(self.hashes)),
        )
        n_draws = 0
        while len(hashes):
            # Short texts need many draws per shingle, so gradually increase the draws per iteration.
            draw_indices = np.arange(
                n_draws + 1, n_draws + 2 + n_draws // 3, dtype=np.uint64
            )
            draws = mix64(hashes + draw_indices[:, None] * GOLDEN_GAMMA)
            intervals = -np.log(hash_to_uniform(draws)) / rates
            arrivals = elapsed + (
                intervals.cumsum(axis=0) if len(draw_indices) > 1 else intervals
            )
            slots = (
                text_ids * size + ((draws & 0xFFFFFF) * size >> 24).view(np.int64)
            ).ravel()
            np.minimum.at(min_times, slots, arrivals.ravel())
            min_indices = np.flatnonzero(min_times[slots] == arrivals.ravel())
            signatures[slots[min_indices]] = hashes[min_indices % len(hashes)]

            active = np.flatnonzero(
                arrivals[-1] < min_times.reshape(-1, size).max(axis=1)[text_ids]
            )
            hashes, rates, text_ids, elapsed = (
                values[active] for values in (hashes, rates, text_ids, arrivals[-1])
            )
            n_draws += len(draw_indices)
        return signatures.reshape(-1, size)

    def similarity(self, left_id: int, right_id: int) -> float:
        """Compute the exact probability Jaccard similarity of the texts at two indices."""
        left, right = (
            slice(*self.offsets[text_id : text_id + 2])
            for text_id in (left_id, right_id)
        )
        _, left_indices, right_indices = np.intersect1d(
            self.hashes[left], self.hashes[right], True, return_indices=True
        )
        x = self.weights[left][left_indices]
        y = self.weights[right][right_indices]
        # After sorting by x / y, the maximum is the y term up to each shingle and the x term after it.
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_suffix_sum = self.weights[left].sum() - x.cumsum()
        y_prefix_sum = self.weights[right].sum() - y.sum() + y.cumsum()
        return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())

    def connect(self, threshold: float) -> np.ndarray:
        """Label each text with the lowest index in its connected component, linking at similarity >= `threshold`."""
        is_candidate = self._similarity_bounds() >= threshold - _ROUNDING_TOLERANCE
        roots = np.full(len(self), -1)
        for root in range(len(self)):
            if roots[root] >= 0:
                continue
            roots[root], frontier = root, [root]
            while frontier:
                text_id = frontier.pop()
                for candidate in np.flatnonzero(is_candidate[text_id] & (roots < 0)):
                    if (
                        self.similarity(text_id, candidate)
                        >= threshold - _ROUNDING_TOLERANCE
                    ):
                        roots[candidate] = root
                        frontier.append(candidate)
        return roots

    def _similarity_bounds(self) -> np.ndarray:
        """Return pairwise upper bounds 1 / (1/s + 1/t - 1), where s and t are the texts' shared weight fractions."""
        order = np.argsort(self.hashes)
        same_as_next = np.append(np.diff(self.hashes[order]) == 0, False)[: len(order)]
        same_as_previous = np.roll(same_as_next, 1)
        is_shared = same_as_next | same_as_previous
        columns = np.cumsum(~same_as_previous[is_shared]) - 1
        text_ids = self.owners()[order[is_shared]]
        weights = self.weights[order[is_shared]]

        overlap = np.zeros((len(self), len(self)))
        block_size = max(_CELLS_PER_MATRIX // len(self), 1)
        block_starts = np.flatnonzero(np.diff(columns // block_size, prepend=-1))
        for start, end in pairwise([*block_starts, len(columns)]):
            matrix = np.zeros((len(self), columns[end - 1] % block_size + 1))
            matrix[text_ids[start:end], columns[start:end] % block_size] = weights[
                start:end
            ]
            overlap += matrix @ np.sign(matrix).T
        fractions = (
            overlap
            / np.maximum(np.bincount(self.owners(), self.weights, len(self)), 1)[
                :, None
            ]
        )
        with np.errstate(divide="ignore"):
            return 1 / (1 / fractions + 1 / fractions.T - 1)
