"""Exact top-k BM25 search over a sharded inverted index."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    inline,
    log,
    log1p,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from returnlens.functions.common import total
from returnlens.functions.draws import DEFAULT_SEED, RowRandom
from returnlens.llm.batches import (
    Tokens,
    lists_from_offsets,
    as_numpy,
    lengths_to_offsets,
    concat_ranges,
    rebatch,
)
from returnlens.llm.expressions import text_or_empty
from returnlens.llm.tables import Store, broadcast_if_small, checkpoint, scratch
from returnlens.llm.wand import ScoredLists, top_hits
from returnlens.sources.tables import create_local_df

SHARD_BYTES = 16 * 2**20
TERMS_PER_QUERY_BLOCK = 2_000_000

# Approximate growth factor in shard count from one search wave to the next.
_WAVE_GROWTH = 4

_SHARD_SCHEMA = """n_terms long, doc_ids array<long>, doc_lengths array<long>,
    terms array<string>, list_lengths array<int>, docs binary, frequencies binary"""
_BLOCK_SCHEMA = """block long, query_ids array<long>, offsets array<long>,
    terms array<string>, idf array<double>, ids binary"""
_HIT_SCHEMA = "block long, query_id long, doc_id long, score double"


@dataclass(frozen=True)
class SearchIndex:
    """A materialized inverted index with one row per shard, plus corpus-wide statistics."""

    shards: DataFrame
    n_docs: int
    mean_length: float
    waves: tuple[int, ...]

    @classmethod
    def build(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> "SearchIndex":
        """Index the full text of each document within its input partition, without a shuffle.

        Terms are lowercased words stripped of surrounding punctuation. Null text is treated as empty,
        duplicate rows are indexed as separate documents, and rows with a null ``doc_id`` are dropped.
        """
        shards = _select_texts(docs, "doc_id").mapInArrow(
            partial(_build_shards, shard_bytes=shard_bytes), _SHARD_SCHEMA
        )
        wave = ceil(
            log(
                float(_WAVE_GROWTH),
                1 - RowRandom(DEFAULT_SEED, "doc_ids").uniform("wave"),
            )
        )
        shards = checkpoint(
            shards.withColumn("wave", wave), "search-index", rows_per_file=1
        )
        n_docs, n_terms, waves = shards.agg(
            total(size("doc_ids")), total("n_terms"), collect_set("wave")
        ).first()
        return cls(
            shards, n_docs, n_terms / n_docs if n_terms else 1.0, tuple(sorted(waves))
        )

    def search(
        self, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75
    ) -> DataFrame:
        """Return the top ``k`` hits per query as ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

        ``queries`` has ``query_id`` and ``text`` columns. A query is the set of terms from all rows with
        the same id, and a hit must contain at least one of them. Queries with a null id or no terms have
        no hits. Scores use corpus-wide document frequencies and mean length, so they are independent of
        sharding. Ties are broken by ascending ``doc_id``.

        Query blocks are cross-joined with shards in waves of increasing size. Each wave uses the k-th best
        scores so far as thresholds, which improves pruning and leaves about k hits to merge per query and wave.
        """
        search_shards = partial(
            _search_shards, k=k, k1=k1, b=b, mean_length=self.mean_length
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
        )
        with scratch(queries.sparkSession, "search") as store:
            blocks = self._query_blocks(queries, store)
            top_k = create_local_df(
                queries.sparkSession, [], f"{_HIT_SCHEMA}, rank int"
            )
            for wave in self.waves:
                kth_hits = top_k.where(col("rank") == k).groupBy("block")
                thresholds = kth_hits.agg(
                    collect_list(struct("query_id", "score")).alias("floors")
                )
                blocks_with_thresholds = store(
                    blocks.join(thresholds, "block", "left"), rows_per_file=1
                )
                # Each task reads its shards and query blocks from storage, avoiding a shuffle or broadcast.
                shard_block_pairs = _pack_as_struct(
                    self.shards.where(col("wave") == wave), "shard"
                ).join(
                    _pack_as_struct(blocks_with_thresholds, "block").hint(
                        "shuffle_replicate_nl"
                    )
                )
                hits = top_k.drop("rank").union(
                    shard_block_pairs.mapInArrow(search_shards, _HIT_SCHEMA)
                )
                top_k = store(hits.withColumn("rank", rank).where(col("rank") <= k))
            return checkpoint(
                top_k.select("query_id", "rank", "doc_id", "score"), "search-hits"
            )

    def _query_blocks(self, queries: DataFrame, store: Store) -> DataFrame:
        """Group queries into blocks of bounded size, with the corpus-wide IDF of each term."""
        query_terms = store(
            _select_texts(queries, "query_id").mapInArrow(
                _query_terms, "query_id long, term string"
            )
        )
        doc_freqs = self.shards.select(
            inline(arrays_zip("terms", "list_lengths"))
        ).toDF("term", "docs")
        matched_doc_freqs = doc_freqs.join(
            broadcast_if_small(store(query_terms.select("term").distinct())), "term"
        )
        idf = log1p((self.n_docs - F.sum("docs") + 0.5) / (F.sum("docs") + 0.5))
        weights = store(matched_doc_freqs.groupBy("term").agg(idf.alias("idf")))
        block = pmod(
            xxhash64("query_id"),
            math.ceil((query_terms.count() + 1) / TERMS_PER_QUERY_BLOCK),
        )
        weighted_terms = query_terms.join(weights, "term").withColumn("block", block)
        return store(
            weighted_terms.groupBy("block").applyInArrow(_pack_queries, _BLOCK_SCHEMA),
            rows_per_file=1,
        )


def _select_texts(rows: DataFrame, key: str) -> DataFrame:
    return rows.where(col(key).isNotNull()).select(
        col(key).cast("long"), text_or_empty().alias("text")
    )


def _pack_as_struct(rows: DataFrame, name: str) -> DataFrame:
    return rows.select(struct("*").alias(name))


def _singleton_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    return lists_from_offsets(np.array([0, len(values)]), values)


def _build_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, shard_bytes):
        # Sort by length so adjacent documents have similar scores, which keeps block-max bounds tight.
        batch = batch.take(
            np.argsort(-as_numpy(pc.binary_length(batch["text"])), kind="stable")
        )
        terms = Tokens.terms(batch["text"])
        term_ids, docs, frequencies = terms.postings()
        yield pa.record_batch(
            {
                "n_terms": [len(terms.ids)],
                "doc_ids": _singleton_list(batch["doc_id"]),
                "doc_lengths": _singleton_list(terms.lengths),
                "terms": _singleton_list(terms.vocabulary),
                "list_lengths": _singleton_list(
                    np.bincount(term_ids, minlength=len(terms.vocabulary)).astype(
                        np.int32
                    )
                ),
                "docs": [docs.tobytes()],
                "frequencies": [frequencies.tobytes()],
            }
        )


def _query_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches):
        terms = Tokens.terms(batch["text"])
        term_ids, row_idx, _ = terms.postings()
        yield pa.record_batch(
            {
                "query_id": batch["query_id"].take(row_idx),
                "term": terms.vocabulary.take(term_ids),
            }
        )


def _pack_queries(rows: pa.Table) -> pa.Table:
    encoded_terms = rows["term"].combine_chunks().dictionary_encode()
    idf = np.empty(len(encoded_terms.dictionary))
    idf[as_numpy(encoded_terms.indices)] = as_numpy(rows["idf"])
    query_ids, query_idx = np.unique(as_numpy(rows["query_id"]), return_inverse=True)
    query_term_pairs, _ = np.unique(
        query_idx << 32 | as_numpy(encoded_terms.indices), return_counts=True
    )
    return pa.table(
        {
            "block": rows["block"][:1],
            "query_ids": _singleton_list(query_ids),
            "offsets": _singleton_list(
                lengths_to_offsets(np.bincount(query_term_pairs >> 32))
            ),
            "terms": _singleton_list(encoded_terms.dictionary),
            "idf": _singleton_list(idf),
            "ids": [query_term_pairs.astype(np.int32).tobytes()],
        }
    )


def _search_shards(
    batches: Iterable[pa.RecordBatch], k: int, **bm25: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, block in zip(batch["shard"], batch["block"]):
            query_ids = as_numpy(block["query_ids"].values)
            offsets = as_numpy(block["offsets"].values)
            thresholds = np.zeros(len(query_ids))
            if block["floors"].is_valid:
                threshold_query_ids, kth_scores = map(
                    as_numpy, block["floors"].values.flatten()
                )
                thresholds[np.searchsorted(query_ids, threshold_query_ids)] = kth_scores
            posting_lists = _score_posting_lists(shard, block, **bm25)
            term_ids = np.frombuffer(block["ids"].as_buffer(), np.int32)
            hits = top_hits(
                posting_lists,
                as_numpy(shard["doc_ids"].values),
                term_ids,
                offsets,
                thresholds,
                k,
            )
            query_idx, doc_ids, scores = map(np.concatenate, zip(*hits))
            block_ids = np.full(len(query_idx), block["block"].as_py())
            yield pa.record_batch(
                {
                    "block": block_ids,
                    "query_id": query_ids[query_idx],
                    "doc_id": doc_ids,
                    "score": scores,
                }
            )


def _score_posting_lists(
    shard: pa.Scalar, block: pa.Scalar, k1: float, b: float, mean_length: float
) -> ScoredLists:
    """Return a BM25-scored posting list for each term in the block, empty for terms missing from the shard."""
    term_idx = as_numpy(
        pc.index_in(block["terms"].values, shard["terms"].values).fill_null(-1)
    )
    stored_lengths = as_numpy(shard["list_lengths"].values)
    lengths = np.append(stored_lengths, 0)[term_idx]
    posting_idx = concat_ranges(lengths_to_offsets(stored_lengths)[term_idx], lengths)
    docs, frequencies = (
        np.frombuffer(shard[name].as_buffer(), np.int32)[posting_idx]
        for name in ("docs", "frequencies")
    )
    length_norms = k1 * (
        1 - b + b * as_numpy(shard["doc_lengths"].values) / mean_length
    )
    scores = (
        np.repeat(as_numpy(block["idf"].values) * (k1 + 1), lengths)
        * frequencies
        / (frequencies + length_norms[docs])
    )
    return ScoredLists.of(lengths, docs, scores, len(length_norms))
