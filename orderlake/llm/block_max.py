"""Exact top-k search over sparse vectors with a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from orderlake.llm.ragged import Ragged, concat_ranges

# Compare scores at this precision so that floating-point error cannot break a tie or wrongly prune a block.
_DECIMALS = 12
_INITIAL_BLOCKS = 4


class BlockMaxIndex:
    """Inverted index that splits posting lists into aligned id ranges and stores each block's maximum weight.

    The dot product of the query weights and these maxima is an upper bound on a block's scores. Blocks are
    scanned by descending bound and pruned if the bound is below the k-th best score. Weights must be positive.
    """

    def __init__(
        self, terms: Ragged, weights: np.ndarray, term_count: int, block_size: int = 64
    ):
        self._blocks = len(terms) // block_size + 1
        term_order = np.argsort(terms.values, kind="stable")
        self._examples = terms.owners[term_order]
        self._weights = weights[term_order]
        block_keys = (
            terms.values[term_order].astype(np.int64) * self._blocks
            + self._examples // block_size
        )
        self._starts = np.searchsorted(
            block_keys, np.arange(term_count * self._blocks + 1)
        )
        self._maxima = np.zeros((term_count, self._blocks))
        np.maximum.at(self._maxima.reshape(-1), block_keys, self._weights)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k examples by positive dot product, breaking ties by lowest id."""
        upper_bounds = weights @ self._maxima[terms]
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = _INITIAL_BLOCKS
        while len(pending):
            batch_ids, batch_scores = self._score_blocks(
                terms, weights, pending[:batch_size]
            )
            ids = np.concatenate([ids, batch_ids])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            if len(scores) == k:
                pending = pending[
                    upper_bounds[pending] >= scores[-1] - 10.0**-_DECIMALS
                ]
        return ids, scores

    def _score_blocks(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        block_keys = (terms[:, None].astype(np.int64) * self._blocks + blocks).ravel()
        lengths = self._starts[block_keys + 1] - self._starts[block_keys]
        postings = concat_ranges(self._starts[block_keys], lengths)
        products = self._weights[postings] * weights.repeat(len(blocks)).repeat(lengths)
        ids, inverse_indices = np.unique(self._examples[postings], return_inverse=True)
        return ids, np.bincount(inverse_indices, products).round(_DECIMALS)
