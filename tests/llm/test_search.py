import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from returnlens.llm import queries, search, wand
from returnlens.llm.batches import PUNCTUATION
from returnlens.llm.search import SearchIndex
from tests.llm.corpora import corpus, edge_case_rows, generate_text, read_table_rows


def extract_terms(text: str | None) -> list[str]:
    return [(word.strip(PUNCTUATION) or word).lower() for word in (text or "").split()]


def assert_matches_brute_force(
    hits: list, docs: list[tuple], query_rows: list[tuple], k: int
) -> None:
    doc_terms = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text, *_ in docs
        if doc_id is not None
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    avg_doc_length = sum(term_freqs.total() for _, term_freqs in doc_terms) / len(
        doc_terms
    )

    def compute_bm25(terms: set[str], term_freqs: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * term_freqs.total() / avg_doc_length)
        return math.fsum(
            math.log((len(doc_terms) + 1) / (doc_freqs[term] + 0.5))
            * 2.2
            * term_freqs[term]
            / (term_freqs[term] + length_norm)
            for term in terms & term_freqs.keys()
        )

    terms_by_query, expected = defaultdict(set), []
    for query_id, text, *_ in query_rows:
        terms_by_query[query_id].update(extract_terms(text))
    for query_id in sorted(terms_by_query.keys() - {None}):
        ranking = sorted(
            (-compute_bm25(terms_by_query[query_id], term_freqs), doc_id)
            for doc_id, term_freqs in doc_terms
        )[:k]
        expected += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranking, 1)
            if neg_score
        ]
    assert [hit[:3] for hit in sorted(hits)] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in sorted(hits)] == pytest.approx(
        [hit[3] for hit in expected], rel=1e-5
    )


def as_queries(docs_df):
    return docs_df.withColumn("query_id", col("doc_id"))


def test_ranking_matches_brute_force_across_shards_waves_and_blocks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(search, "TERMS_PER_QUERY_BLOCK", 3000)
    monkeypatch.setattr(wand, "WINDOW_DOCS", 8)
    docs = edge_case_rows() + [
        (n, generate_text(n, 5 + n % 90), None) for n in range(300)
    ]
    docs += [(n, generate_text(7, 12), None) for n in range(1000, 1030)]
    query_rows = (
        edge_case_rows()
        + docs[8:300:7]
        + [(5000, "unheard-of", None), (5001, "T, t!", None)]
    )
    index = SearchIndex.build(corpus(spark, docs), shard_bytes=6000)
    assert len(index.waves) > 1
    assert_matches_brute_force(
        index.search(as_queries(corpus(spark, query_rows)), k=4).collect(),
        docs,
        query_rows,
        4,
    )


def test_job_matches_brute_force(spark, medium_data):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(medium_data, "documents")
    ]
    hits = queries.similar_documents(spark, medium_data).collect()
    assert_matches_brute_force(
        hits, docs, [doc for doc in docs if doc[0] % 50 == 0], 10
    )


@pytest.mark.parametrize(
    ("docs", "asked"), [([], ["word"]), ([None], ["word"]), (["word"], [])]
)
def test_returns_no_hits_without_documents_terms_or_queries(spark, docs, asked):
    index = SearchIndex.build(corpus(spark, [(1, text, None) for text in docs]))
    assert index.search(
        as_queries(corpus(spark, [(1, text, None) for text in asked]))
    ).isEmpty()
