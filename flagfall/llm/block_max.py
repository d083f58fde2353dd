"""Exact top-k search by dot product in a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011. Vectors are
partitioned into blocks, and each term's posting list stores its maximum weight per block. These
maxima give an upper bound on every score in a block, so blocks are scored in descending order of
bound and pruned once their bound is below the k-th best score.
"""

from dataclasses import dataclass

import numpy as np

from flagfall.llm.arrays import (
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    find_runs,
)


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors in CSR format, each with positive `weights` and ascending `terms`.

    Vector `i` spans `offsets[i]:offsets[i + 1]`.
    """

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(self.offsets[number], self.offsets[number + 1])
        return self.terms[entries], self.weights[entries]


class BlockMaxIndex:
    def __init__(self, vectors: SparseVectors, n_terms: int, block_size: int = 64):
        sizes = np.diff(vectors.offsets)
        vector_ids = row_indices(sizes)
        # Cluster vectors by their highest-weight term to keep the other terms' block maxima low.
        top_terms = np.full(len(vectors), n_terms)
        weight_order = np.lexsort((-vectors.weights, vector_ids))
        top_terms[sizes > 0] = vectors.terms[
            weight_order[vectors.offsets[:-1][sizes > 0]]
        ]
        self._vector_at = np.argsort(top_terms, kind="stable")
        positions = np.argsort(self._vector_at)[vector_ids]

        order = np.lexsort((positions, vectors.terms))
        terms = vectors.terms[order]
        self._places = positions[order]
        self._weights = vectors.weights[order]
        # A run holds the postings for one (term, block) pair.
        self._run_starts, self._run_sizes = find_runs(terms, self._places // block_size)
        self._run_blocks = self._places[self._run_starts] // block_size
        self._run_maxima = np.maximum.reduceat(self._weights, self._run_starts)
        self._n_runs = np.bincount(terms[self._run_starts], minlength=n_terms)
        self._first_runs = lengths_to_offsets(self._n_runs)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the indices and scores of the top `k` vectors that share a term with the query.

        Ties are broken by ascending vector index.
        """
        n_runs = self._n_runs[terms]
        run_ids = concat_ranges(self._first_runs[terms], n_runs)
        query_weights = np.repeat(weights, n_runs)
        blocks = self._run_blocks[run_ids]
        upper_bounds = np.bincount(blocks, query_weights * self._run_maxima[run_ids])
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        n_blocks = 4
        while len(pending_blocks):
            block_mask = np.zeros(len(upper_bounds), bool)
            block_mask[pending_blocks[:n_blocks]] = True
            run_mask = block_mask[blocks]
            ids, scores = self._score(run_ids[run_mask], query_weights[run_mask])
            ids = np.concatenate([top_ids, ids])
            scores = np.concatenate([top_scores, scores])
            top_k = np.lexsort((ids, -scores))[:k]
            top_ids, top_scores = ids[top_k], scores[top_k]
            pending_blocks = pending_blocks[n_blocks:]
            n_blocks = 4 * n_blocks
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= top_scores[-1]
                ]
        return top_ids, top_scores

    def _score(
        self, run_ids: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the vectors in the given runs.

        Scores and upper bounds are summed in the same order, so floating-point rounding never
        makes a score exceed its bound.
        """
        sizes = self._run_sizes[run_ids]
        postings = concat_ranges(self._run_starts[run_ids], sizes)
        products = np.repeat(query_weights, sizes) * self._weights[postings]
        scores = np.bincount(self._places[postings], products)
        positions = np.flatnonzero(scores > 0)
        return self._vector_at[positions], scores[positions]
