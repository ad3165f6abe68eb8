"""Block-max WAND over one shard of an inverted index (Ding and Suel, SIGIR 2011).

A document is fully scored only if its score upper bound reaches the threshold, the k-th best score
so far. Both pruning tests are vectorized instead of advancing one cursor at a time, and queries
are batched so that their long posting lists are traversed together in one matrix product:

- Block-max test: a block of documents is skipped if, for every query, the sum of the block maxima
  of its posting lists is below the threshold.
- Pivot test: posting lists before the pivot, whose summed maxima cannot reach the threshold, are never
  traversed. Their block maxima serve as upper bounds, and they are probed only for documents that pass.
"""

from itertools import pairwise

import numpy as np

from tillflow.llm.arrays import find_equal_runs, sizes_to_offsets, sizes_to_group_ids

BLOCK_SIZE = 64

# Posting lists covering at least this fraction of the shard are stored densely for random access and skipping.
_LONG_LIST_FRACTION = 1 / 12
# Maximum fraction of the threshold that lists before the pivot may contribute. A value of 1 would skip
# the most lists, but nearly every document in the remaining lists would then have to be fully scored.
_PIVOT_SHARE = 0.3
# Approximate number of values per array in a query batch, regardless of shard size.
_MAX_BATCH_VALUES = 1 << 20


class Postings:
    """Posting lists for a shard of `size` documents, concatenated by term with `lengths[t]` entries for term `t`.

    An impact is a term's positive contribution to a document's score. `probed` counts fully scored documents,
    and `batch_size` is the number of queries to search per call.
    """

    def __init__(
        self, size: int, lengths: np.ndarray, documents: np.ndarray, impacts: np.ndarray
    ):
        self._padded = -(-size // BLOCK_SIZE) * BLOCK_SIZE
        is_long = lengths >= _LONG_LIST_FRACTION * self._padded
        in_long_list = np.repeat(is_long, lengths)
        list_ids = sizes_to_group_ids(lengths[is_long])
        maxima = np.maximum.reduceat(
            impacts[in_long_list], find_equal_runs(list_ids)[0]
        )

        # Order long lists by ascending maximum impact, so the lists before the pivot form a prefix.
        list_ranks = np.argsort(np.argsort(maxima))
        self._maxima = np.sort(maxima)
        self._long_lists = np.zeros((self._padded, len(maxima)), np.float32)
        self._long_lists[documents[in_long_list], list_ranks[list_ids]] = impacts[
            in_long_list
        ]
        self._block_maxima = (
            self._long_lists.reshape(
                self._padded // BLOCK_SIZE, BLOCK_SIZE, len(maxima)
            )
            .max(axis=1)
            .T
        )
        self._number_of = np.full(len(lengths), -1, np.int32)
        self._number_of[is_long] = list_ranks
        short_lengths = np.where(is_long, 0, lengths)
        self._short_documents = _as_byte_strings(
            documents[~in_long_list].astype(np.int32), short_lengths
        )
        self._short_impacts = _as_byte_strings(
            impacts[~in_long_list].astype(np.float32), short_lengths
        )
        self.batch_size = max(_MAX_BATCH_VALUES // max(self._padded, len(maxima)), 1)
        self.probed = 0

    def top(
        self, terms: np.ndarray, k: int, threshold: float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` documents that reach `threshold`, including ties, and their exact scores."""
        return self.top_of_each(
            terms, np.array([len(terms)]), k, np.array([threshold])
        )[1:]

    def top_of_each(
        self, terms: np.ndarray, sizes: np.ndarray, k: int, thresholds: np.ndarray
    ) -> tuple:
        """Batched `top`, where query `i` has the next `sizes[i]` terms. Return each hit's query, document and score."""
        list_ranks = self._number_of[terms]
        query_matrix = np.zeros((len(sizes), len(self._maxima)), np.float32)
        query_matrix[
            sizes_to_group_ids(sizes)[list_ranks >= 0], list_ranks[list_ranks >= 0]
        ] = 1
        short_scores = self._short_scores(terms, sizes)
        scores_by_block = short_scores.reshape(len(sizes), -1, BLOCK_SIZE)
        short_maxima = scores_by_block.max(axis=2)
        thresholds = np.maximum(thresholds, np.finfo(np.float32).tiny)

        def compute_full_scores(
            queries: np.ndarray, documents: np.ndarray
        ) -> np.ndarray:
            self.probed += len(documents)
            scores = short_scores[queries, documents]
            for chunk in (
                slice(start, start + BLOCK_SIZE)
                for start in range(0, len(scores), BLOCK_SIZE)
            ):
                scores[chunk] += (
                    self._long_lists[documents[chunk]] * query_matrix[queries[chunk]]
                ).sum(axis=1, dtype=float)
            return scores

        def raise_thresholds(queries: np.ndarray, candidates: np.ndarray) -> None:
            if candidates.shape[1] == k:
                scores = compute_full_scores(
                    np.repeat(queries, k), candidates.ravel()
                ).reshape(-1, k)
                thresholds[queries] = np.maximum(
                    thresholds[queries], scores.min(axis=1)
                )

        # Seed unset thresholds from the top candidates on rare terms so that pruning starts immediately.
        unseeded = np.flatnonzero(thresholds == np.finfo(np.float32).tiny)
        blocks = _top_k_indices(short_maxima[unseeded], k)
        raise_thresholds(
            unseeded,
            blocks * BLOCK_SIZE
            + scores_by_block[unseeded[:, None], blocks].argmax(axis=2),
        )
        # Bounds are summed in float32, so relax the thresholds to allow for rounding error.
        slack = 1 - (query_matrix.sum(axis=1, dtype=float) + 4) * 2.0**-23

        pivot = (
            (
                np.cumsum(query_matrix * self._maxima, axis=1)
                < _PIVOT_SHARE * thresholds[:, None]
            )
            .all(axis=0)
            .sum()
        )
        active_blocks = (
            short_maxima + query_matrix @ self._block_maxima
            >= (slack * thresholds)[:, None]
        ).any(axis=0)
        bounds = self._long_bounds(query_matrix, pivot, active_blocks)
        bounds += short_scores.astype(np.float32)

        def get_candidate_mask() -> np.ndarray:
            return bounds >= (slack * thresholds).astype(np.float32)[:, None]

        queries_to_refine = np.flatnonzero(
            [np.count_nonzero(mask) > 2 * k for mask in get_candidate_mask()]
        )
        raise_thresholds(
            queries_to_refine, _top_k_indices(bounds[queries_to_refine], k)
        )
        queries, documents = np.divmod(
            np.flatnonzero(get_candidate_mask()), self._padded
        )
        scores = compute_full_scores(queries, documents)
        is_top_k = (
            scores
            >= np.maximum(
                thresholds, _kth_score_per_query(queries, scores, len(sizes), k)
            )[queries]
        )
        return queries[is_top_k], documents[is_top_k], scores[is_top_k]

    def _short_scores(self, terms: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the exact score contribution of the short posting lists, by query and document."""
        scores = np.zeros((len(sizes), self._padded))
        documents = self._short_documents[terms].tolist()
        impacts = self._short_impacts[terms].tolist()
        for query_scores, (start, end) in zip(
            scores, pairwise(sizes_to_offsets(sizes).tolist())
        ):
            doc_indices = np.frombuffer(
                b"".join(documents[start:end]), np.int32
            ).astype(np.intp)
            np.add.at(
                query_scores,
                doc_indices,
                np.frombuffer(b"".join(impacts[start:end]), np.float32).astype(float),
            )
        return scores

    def _long_bounds(
        self, query_matrix: np.ndarray, pivot: int, active_blocks: np.ndarray
    ) -> np.ndarray:
        """Return upper bounds on the long-list scores, by query and document. Only valid within active blocks."""
        bounds = np.zeros((len(query_matrix), self._padded), np.float32)
        for start, count in zip(*find_equal_runs(active_blocks)):
            if active_blocks[start]:
                doc_slice = slice(start * BLOCK_SIZE, (start + count) * BLOCK_SIZE)
                np.matmul(
                    query_matrix[:, pivot:],
                    self._long_lists[doc_slice, pivot:].T,
                    out=bounds[:, doc_slice],
                )
        bounds.reshape(len(query_matrix), -1, BLOCK_SIZE)[:] += (
            query_matrix[:, :pivot] @ self._block_maxima[:pivot]
        )[:, :, None]
        return bounds


def _as_byte_strings(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pack each posting list into a byte string, so a query's lists can be copied in bulk rather than per posting."""
    buffer = values.tobytes()
    offsets = sizes_to_offsets(lengths[lengths > 0]) * values.itemsize
    non_empty = lengths > 0
    strings = np.full(len(lengths), b"", object)
    strings[non_empty] = np.fromiter(
        (buffer[start:end] for start, end in pairwise(offsets.tolist())), object
    )
    return strings


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` largest values in each row, or all indices if there are fewer than `k`."""
    k = min(k, values.shape[1])
    return np.argpartition(values, -k, axis=1)[:, -k:]


def _kth_score_per_query(
    queries: np.ndarray, scores: np.ndarray, n_queries: int, k: int
) -> np.ndarray:
    """Return the k-th highest score for each query, or zero if it has fewer than `k` scores."""
    counts = np.bincount(queries, minlength=n_queries)
    sorted_scores = np.append(scores[np.lexsort((-scores, queries))], 0.0)
    return sorted_scores[
        np.where(counts >= k, sizes_to_offsets(counts)[:-1] + k - 1, -1)
    ]
