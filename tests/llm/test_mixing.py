import math
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest

from returnlens.functions.draws import DEFAULT_SEED, RowRandom
from returnlens.llm import queries
from returnlens.llm.mixing import cyclic_weights, mix, explode_copies
from returnlens.sources.tables import create_local_df
from tests.llm.corpora import (
    assert_preserves_other_columns,
    assert_no_python_udfs,
    corpus,
    edge_case_rows,
    generate_text,
    read_table_rows,
)


def redistribute_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weights.get(source, 0) for source in sizes if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if scale * uncapped_weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped |= newly_capped


def test_job_samples_each_source_close_to_target_size(spark, medium_data):
    sizes = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_table_rows(medium_data, "documents")
    }
    mixed = queries.source_mix(spark, medium_data).toPandas()
    assert (
        dict(zip(mixed.doc_id, mixed["size"])) == sizes
        and (mixed.taken <= 3 * mixed["size"]).all()
    )
    totals = mixed.groupby("source")["size"].sum().to_dict()
    targets = redistribute_targets(totals, dict(zip(sorted(totals), cycle([1, 2, 3]))))
    for source, docs in mixed.groupby("source"):
        assert set(docs.source_size) == {totals[source]} and list(set(docs.target)) == [
            pytest.approx(targets[source])
        ]
        assert abs(docs.taken.sum() - targets[source]) <= docs["size"].max() / 2


def test_allocates_full_copies_then_pareto_samples_remainder(spark, as_if_large):
    rows = edge_case_rows() + [
        (n, generate_text(n, 20 + n % 7 * 60), "books") for n in range(150)
    ]
    rows += [(200, "unweighted words", "spam"), (201, "", "void")]
    weights = {
        None: 1.0,
        "web": 5.0,
        "": 0.001,
        "books": 1.0,
        "void": 2.0,
        "absent": 9.0,
    }
    mixed = mix(
        corpus(spark, rows),
        create_local_df(spark, weights.items(), "source string, weight double"),
    )
    actual = mixed.withColumn(
        "draw", RowRandom(DEFAULT_SEED, "doc_id", "size").uniform("mix")
    ).collect()
    assert len(actual) == len(rows)
    assert_no_python_udfs(mixed)
    assert_preserves_other_columns(
        actual, "size", "source_size", "target", "copies", "draw"
    )

    by_source = defaultdict(list)
    for row in actual:
        by_source[row.source].append(row)
    targets = redistribute_targets(
        {source: sum(row.size for row in docs) for source, docs in by_source.items()},
        weights,
    )
    assert {row.source: row.target for row in actual} == pytest.approx(targets)
    assert {row.copies for row in by_source["web"] if row.size} == {3}
    assert {row.copies for row in actual if row.source == "spam" or not row.size} == {0}

    books = by_source["books"]
    full_copies, remainder = divmod(targets["books"], books[0].source_size)
    scale = remainder / sum(row.size * math.log1p(row.size) for row in books)
    books.sort(
        key=lambda row: row.draw
        / (1 - row.draw)
        * (1 / (scale * math.log1p(row.size)) - 1)
    )
    errors = [
        abs(n_words - remainder)
        for n_words in accumulate((row.size for row in books), initial=0)
    ]
    n_sampled = errors.index(min(errors))
    assert full_copies == 1 and [row.copies for row in books] == [2] * n_sampled + [
        1
    ] * (150 - n_sampled)
    copy_counts = Counter(
        row.doc_id for row in explode_copies(mixed).where("source = 'books'").collect()
    )
    assert copy_counts == {row.doc_id: row.copies for row in books}


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = corpus(
        spark, [(1, "", source) for source in ("🎁", None, "Ｆ", "a", "B", "a")]
    )
    assert dict(cyclic_weights(docs, (1, 2, 3)).collect()) == {
        "B": 1,
        "a": 2,
        "Ｆ": 3,
        "🎁": 1,
        None: 2,
    }


def test_empty_corpus_returns_no_rows(spark):
    docs = corpus(spark, [])
    assert mix(docs, cyclic_weights(docs, (1,))).isEmpty()
