"""Exact top-k cosine search over a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from epipanel.llm.ragged import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_start_mask,
)

BLOCK_ROWS = 64
FIRST_WAVE_BLOCKS = 8

# Round similarities so that ties do not depend on floating-point summation order.
DECIMALS = 9


class BlockMaxIndex:
    """Inverted index of unit vectors, with one posting segment and its maximum weight per term and row block.

    The dot product of the query weights and those maxima is an upper bound on the similarity of any row
    in a block. Blocks are scored in descending bound order until no remaining block can contain a
    top-``k`` row. Rows are sorted by their highest-weighted term to keep the bounds tight.
    """

    def __init__(
        self,
        offsets: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
    ) -> None:
        row_ids = offsets_to_parent_indices(offsets)
        top_postings = np.lexsort((-weights, row_ids))[run_start_mask(row_ids)]
        self._rows = row_ids[top_postings][
            np.lexsort((-weights[top_postings], terms[top_postings]))
        ]
        row_positions = np.zeros(len(offsets) - 1, np.int32)
        row_positions[self._rows] = np.arange(len(self._rows))

        term_order = np.lexsort((row_positions[row_ids], terms))
        blocks, self._seats = np.divmod(row_positions[row_ids[term_order]], BLOCK_ROWS)
        terms = terms[term_order]
        self._weights = weights[term_order]
        self._starts = np.flatnonzero(run_start_mask(terms) | run_start_mask(blocks))
        self._sizes = np.diff(self._starts, append=len(terms))
        self._blocks = blocks[self._starts]
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._segment_counts = np.bincount(terms[self._starts], minlength=term_count)
        self._first_segments = sizes_to_offsets(self._segment_counts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``k`` rows nearest to a unit query vector, and their cosine similarities.

        Only rows that share a term with the query are returned. Ties are broken by lowest row index.
        """
        segments = ranges(self._first_segments[terms], self._segment_counts[terms])
        query_weights = np.repeat(weights, self._segment_counts[terms])
        blocks = self._blocks[segments]
        upper_bounds = np.bincount(blocks, query_weights * self._maxima[segments])
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        rows = np.empty(0, np.int64)
        similarities = np.empty(0)
        batch_size = FIRST_WAVE_BLOCKS
        while len(pending_blocks):
            batch = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            batch_positions = np.full(len(upper_bounds), -1)
            batch_positions[batch] = np.arange(len(batch))
            in_batch = batch_positions[blocks] >= 0
            sizes = self._sizes[segments[in_batch]]
            postings = ranges(self._starts[segments[in_batch]], sizes)
            score_indices = (
                np.repeat(batch_positions[blocks[in_batch]] * BLOCK_ROWS, sizes)
                + self._seats[postings]
            )
            scores = np.bincount(
                score_indices,
                np.repeat(query_weights[in_batch], sizes) * self._weights[postings],
            )
            hits = np.flatnonzero(scores)
            rows = np.concatenate(
                [
                    rows,
                    self._rows[
                        batch[hits // BLOCK_ROWS] * BLOCK_ROWS + hits % BLOCK_ROWS
                    ],
                ]
            )
            similarities = np.concatenate([similarities, scores[hits].round(DECIMALS)])
            top_k = np.lexsort((rows, -similarities))[:k]
            rows = rows[top_k]
            similarities = similarities[top_k]
            if len(rows) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= similarities[-1] - 10.0**-DECIMALS
                ]
        return rows, similarities
