"""Block-max WAND (Ding and Suel, 2011) over one shard, processed one window of documents at a time.

A query's short posting lists are scored exactly up front, with each posting as its own block. Its long
lists are evaluated lazily and, as in standard WAND, contribute their upper bounds until then:

1. A document is a pivot if its short-list score plus the long lists' maxima reaches the threshold.
2. A shallow move replaces those maxima with the maxima of the document's block.
3. Long lists are read only for pivots that still reach the threshold. The threshold is then raised.

Scores are integer multiples of ``SCORE_UNIT``, so sums are exact and identical documents tie in any shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from returnlens.llm.batches import lengths_to_offsets, concat_ranges

SCORE_UNIT = 2.0**-24

BLOCK_DOCS = 4
WINDOW_DOCS = 1024

# A posting list is long if it contains at least this fraction of the shard's documents.
LONG_LIST_SHARE = 0.08

_POSTINGS_AT_ONCE = 2**20


@dataclass(frozen=True)
class ScoredLists:
    """A shard's posting lists with per-posting impact scores. Long lists are also stored as dense columns."""

    offsets: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray
    long_column: np.ndarray
    long_impacts: np.ndarray
    block_maxima: np.ndarray
    list_maxima: np.ndarray

    @classmethod
    def of(
        cls, lengths: np.ndarray, docs: np.ndarray, scores: np.ndarray, n_docs: int
    ) -> "ScoredLists":
        offsets = lengths_to_offsets(lengths)
        impacts = np.ceil(scores / SCORE_UNIT)
        long_terms = np.flatnonzero(lengths >= LONG_LIST_SHARE * n_docs)
        long_column = np.full(len(lengths), -1)
        long_column[long_terms] = np.arange(len(long_terms))
        n_blocks = -(-n_docs // BLOCK_DOCS)
        postings = concat_ranges(offsets[long_terms], lengths[long_terms])
        dense = np.zeros((n_blocks * BLOCK_DOCS, len(long_terms)))
        dense[
            docs[postings], np.repeat(long_column[long_terms], lengths[long_terms])
        ] = impacts[postings]
        block_maxima = dense.reshape(n_blocks, BLOCK_DOCS, len(long_terms)).max(axis=1)
        return cls(
            offsets,
            docs,
            impacts,
            long_column,
            dense,
            block_maxima,
            block_maxima.max(axis=0),
        )


def top_hits(
    lists: ScoredLists,
    doc_ids: np.ndarray,
    terms: np.ndarray,
    offsets: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield arrays of query index, document id and score for each query's top ``k`` hits.

    Hits must reach the query's minimum score, and ties are broken by document id.
    Query ``i`` consists of the posting lists ``terms[offsets[i]:offsets[i + 1]]``.
    """
    short_lengths = np.where(lists.long_column < 0, np.diff(lists.offsets), 0)
    cumulative_cost = lengths_to_offsets(short_lengths[terms])[
        offsets[:-1]
    ] + np.arange(len(min_scores)) * sum(lists.long_impacts.shape)
    batch_starts = np.unique(cumulative_cost // _POSTINGS_AT_ONCE, return_index=True)[
        1
    ].tolist()
    for start, stop in pairwise([*batch_starts, len(min_scores)]):
        query_ids = np.repeat(
            np.arange(stop - start), np.diff(offsets[start : stop + 1])
        )
        thresholds = np.maximum(min_scores[start:stop] / SCORE_UNIT, 1)
        query, doc, score = _search(
            lists,
            doc_ids,
            terms[offsets[start] : offsets[stop]],
            query_ids,
            thresholds,
            k,
        )
        yield query + start, doc_ids[doc], score * SCORE_UNIT


def _search(
    lists: ScoredLists,
    doc_ids: np.ndarray,
    terms: np.ndarray,
    query_ids: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (n_slots, n_long), n_queries = lists.long_impacts.shape, len(thresholds)
    is_long = lists.long_column[terms] >= 0
    long_mask = np.zeros((n_queries, n_long))
    long_mask[query_ids[is_long], lists.long_column[terms[is_long]]] = 1
    list_bound = long_mask @ lists.list_maxima
    block_bound = long_mask @ lists.block_maxima.T

    starts = lists.offsets[terms[~is_long]]
    lengths = lists.offsets[terms[~is_long] + 1] - starts
    postings = concat_ranges(starts, lengths)
    slots = np.repeat(query_ids[~is_long] * n_slots, lengths)
    slots += lists.docs.take(postings)
    short_scores = np.bincount(
        slots, lists.impacts.take(postings), n_queries * n_slots
    ).reshape(n_queries, n_slots)

    top_k = np.empty(0, int), np.empty(0, int), np.empty(0)
    for window in range(0, n_slots, WINDOW_DOCS):
        partial_scores = short_scores[:, window : window + WINDOW_DOCS]
        is_pivot = partial_scores >= (thresholds - list_bound)[:, None]
        min_partial = (
            thresholds[:, None]
            - block_bound[
                :, window // BLOCK_DOCS : (window + WINDOW_DOCS) // BLOCK_DOCS
            ]
        )
        is_pivot &= partial_scores >= min_partial.repeat(BLOCK_DOCS, axis=1)
        is_candidate = is_pivot.any(axis=0)
        if not is_candidate.any():
            continue
        query, doc = np.divmod(np.flatnonzero(is_pivot), partial_scores.shape[1])
        long_scores = (
            long_mask
            @ lists.long_impacts.take(window + np.flatnonzero(is_candidate), axis=0).T
        )
        score, doc = (
            partial_scores[query, doc]
            + long_scores[query, is_candidate.cumsum()[doc] - 1],
            window + doc,
        )
        is_hit = score >= thresholds[query]
        query, doc, score = (
            np.concatenate([old, new[is_hit]])
            for old, new in zip(top_k, (query, doc, score))
        )
        order = np.lexsort((doc_ids[doc], -score, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        kth_indices = order[rank == k - 1]
        top_indices = order[rank < k]
        thresholds[query[kth_indices]] = score[kth_indices]
        top_k = query[top_indices], doc[top_indices], score[top_indices]
    return top_k
