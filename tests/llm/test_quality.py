import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from returnlens.llm import queries
from returnlens.llm.boosting import BoostedTrees
from returnlens.llm.quality import COUNTS, QualityModel
from returnlens.llm.tables import read_corpus_table
from returnlens.sources.tables import create_local_df
from tests.llm.corpora import (
    assert_preserves_other_columns,
    corpus,
    edge_case_rows,
    generate_text,
    read_table_rows,
)


def expected_base_counts(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def actual_base_counts(row) -> tuple:
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
        row.base_failed,
    )


def test_base_counts_match_reference_on_edge_cases(spark):
    eight_words = "a b c d e f g h"
    texts = [
        eight_words,
        eight_words,
        f"{eight_words}\n{eight_words}\n\n \n{eight_words}\r\n",
        "x " * 9,
        "a\xa0b\x1cc\vd <#>",
        generate_text(1, 20),
    ]
    scored_rows = (
        QualityModel()
        .apply(corpus(spark, edge_case_rows() + [(1, text, "web") for text in texts]))
        .collect()
    )
    assert len(scored_rows) == len(edge_case_rows()) + len(texts)
    assert [actual_base_counts(row) for row in scored_rows] == [
        expected_base_counts(row.text) for row in scored_rows
    ]
    assert all(row.kept != row.base_failed for row in scored_rows)
    assert_preserves_other_columns(
        scored_rows, *COUNTS, "quality_score", "base_failed", "kept"
    )


def test_job_computes_base_counts_for_every_document(spark, small_data):
    actual = {
        row.doc_id: actual_base_counts(row)
        for row in queries.quality_verdicts(spark, small_data).collect()
    }
    assert actual == {
        row["doc_id"]: expected_base_counts(row["text"])
        for row in read_table_rows(small_data, "documents")
    }


def test_model_rejects_held_out_low_quality_docs_that_pass_base_rules(
    spark, medium_data
):
    docs_df, labels_df = (
        read_corpus_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    model = QualityModel.fit(docs_df, labels_df.where("doc_id % 2 = 0"))
    scored_pdf = (
        model.apply(docs_df)
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .where("NOT base_failed")
        .toPandas()
    )
    assert scored_pdf.kept[scored_pdf.quality == 1].mean() > 0.98
    assert scored_pdf.kept[scored_pdf.quality == 0].mean() < 0.15


def test_empty_corpus_fits_no_trees_and_returns_no_rows(spark):
    docs_df = corpus(spark, [])
    labels_df = create_local_df(
        spark, [(1, 1), (2, None), (None, 0)], "doc_id long, quality int"
    )
    model = QualityModel.fit(docs_df, labels_df)
    assert model.trees is None and model.apply(docs_df).isEmpty()


def test_monotonic_constraints_hold_and_spark_margins_match_numpy(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(3000, 3))
    non_monotonic_signal = (
        features[:, 0]
        + 2 * np.sin(4 * features[:, 0])
        - features[:, 1] * features[:, 2]
    )
    trees = BoostedTrees.fit(
        features,
        (non_monotonic_signal > 0).astype(float),
        [1, -1, 0],
        n_trees=20,
        depth=4,
    )
    for feature_index, direction in ((0, 1), (1, -1)):
        increased_features = features + np.eye(3)[feature_index] * rng.random((3000, 1))
        margin_delta = direction * (
            trees.margin(increased_features) - trees.margin(features)
        )
        assert margin_delta.min() >= -1e-12 and margin_delta.max() > 0.1

    features_df = create_local_df(
        spark, [[row] for row in features[:50].tolist()], "features array<double>"
    )
    spark_margins = [
        margin
        for (margin,) in features_df.select(
            trees.margin_column(col("features"))
        ).collect()
    ]
    np.testing.assert_allclose(spark_margins, trees.margin(features[:50]))
