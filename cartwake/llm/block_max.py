"""Exact nearest-neighbour search on sparse vectors with a block-max inverted index (Ding and Suel)."""

import numpy as np

from cartwake.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

# Round similarity scores to this many decimals so that summation order does not affect ties.
_DECIMALS = 12


class BlockMaxIndex:
    """Inverted index over vectors with positive weights, split into blocks of consecutive vectors.

    Vector i has the entries from `offsets[i]` to `offsets[i + 1]`. The index stores each term's
    maximum weight per block, giving an upper bound on a query's inner product with any vector in it.
    """

    def __init__(
        self,
        offsets: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
        block_size: int = 128,
    ):
        vector_ids = offsets_to_parent_indices(offsets)
        self._block_size = block_size
        self._blocks = -(-(len(offsets) - 1) // block_size)
        term_block_ids = (
            terms.astype(np.int64) * self._blocks + vector_ids // block_size
        )
        order = np.argsort(term_block_ids, kind="stable")
        self._places = (vector_ids % block_size)[order]
        self._weights = weights[order]
        self._starts = sizes_to_offsets(
            np.bincount(term_block_ids, minlength=term_count * self._blocks)
        )
        self._maxima = np.zeros((term_count, self._blocks))
        np.maximum.at(self._maxima.ravel(), term_block_ids, weights)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top `k` vectors by positive inner product.

        Ties go to the lowest ID. Blocks are scored in descending order of upper bound, doubling
        the batch size at each step, until no remaining block can reach the k-th best score.
        """
        upper_bounds = weights @ self._maxima[terms]
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        threshold = 10.0**-_DECIMALS
        batch_size = 2
        while len(pending_blocks):
            block_ids = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 2 * batch_size
            scores = self._products(terms, weights, block_ids)
            block_idx, vector_idx = np.nonzero(scores >= threshold)
            top_ids = np.concatenate(
                [top_ids, block_ids[block_idx] * self._block_size + vector_idx]
            )
            top_scores = np.concatenate([top_scores, scores[block_idx, vector_idx]])
            order = np.lexsort([top_ids, -top_scores])[:k]
            top_ids = top_ids[order]
            top_scores = top_scores[order]
            if len(top_ids) == k:
                threshold = top_scores[-1]
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] + 10.0**-_DECIMALS >= threshold
                ]
        return top_ids, top_scores

    def _products(
        self, terms: np.ndarray, weights: np.ndarray, block_ids: np.ndarray
    ) -> np.ndarray:
        """Return the query's inner product with each vector in the given blocks, one row per block."""
        term_block_ids = (terms * self._blocks + block_ids[:, None]).ravel()
        starts = self._starts[term_block_ids]
        sizes = self._starts[term_block_ids + 1] - starts
        postings = concat_ranges(starts, sizes)
        block_idx, term_idx = np.divmod(
            np.repeat(np.arange(len(term_block_ids)), sizes), len(terms)
        )
        scores = np.bincount(
            block_idx * self._block_size + self._places[postings],
            weights[term_idx] * self._weights[postings],
            len(block_ids) * self._block_size,
        )
        return scores.round(_DECIMALS).reshape(len(block_ids), -1)
