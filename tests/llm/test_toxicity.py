"""The "insults" in this module are nonsense words used as synthetic toxic text."""

import zlib
from itertools import accumulate, combinations

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from returnlens.llm import queries
from returnlens.llm.toxicity import ToxicityModel, maximal_segments
from returnlens.sources.tables import create_local_df
from tests.brute_force import roc_auc
from tests.llm.corpora import (
    assert_preserves_other_columns,
    corpus,
    edge_case_rows,
    generate_text,
)

INSULTS = "Zorkle! zargle, zunkle"


def find_maximal_segments(
    prefix_sums: list[int], start: int, stop: int
) -> list[tuple[int, int]]:
    """Find the segment with the largest positive sum (shortest on ties), then recurse on both sides."""
    segments = combinations(range(start, stop + 1), 2)
    left, right = max(
        segments,
        key=lambda seg: (prefix_sums[seg[1]] - prefix_sums[seg[0]], seg[0] - seg[1]),
        default=(0, 0),
    )
    if prefix_sums[right] <= prefix_sums[left]:
        return []
    return [
        *find_maximal_segments(prefix_sums, start, left),
        (left, right),
        *find_maximal_segments(prefix_sums, right, stop),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(-6, 5), max_size=30))
def test_linear_scan_finds_all_maximal_segments(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[first], positive_indices[last] + 1)
        for first, last in segments
    ] == find_maximal_segments(prefix_sums, 0, len(scores))


def test_detects_toxic_passages_and_unseen_inflections_in_long_text(spark, as_if_large):
    examples = [
        (
            n,
            f"{generate_text(n, 40)} {INSULTS * (n % 4 == 0)} {generate_text(n + 500, 40)}",
            "web",
        )
        for n in range(200)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (-1, 0),
        (-6, 0),
        (-6, 0),
        (-2, None),
        (None, 1),
    ]
    labels_df = create_local_df(spark, label_rows, "doc_id long, toxic int")
    model = ToxicityModel.fit(corpus(spark, examples + edge_case_rows()), labels_df)

    long_text = f"{generate_text(901, 30_000)} {INSULTS} {generate_text(902, 30_000)} zorkler zargles zunkled"
    scored_rows = model.apply(
        corpus(spark, [(1, long_text, None), *edge_case_rows()])
    ).collect()
    (toxic_row,) = [row for row in scored_rows if row.score >= 0.5]
    assert [(passage.start, passage.end) for passage in toxic_row.passages] == [
        (30_000, 30_003),
        (60_003, 60_006),
    ]
    assert [
        (row.passages, 0 < row.score < 0.1)
        for row in scored_rows
        if row is not toxic_row
    ] == [([], True)] * len(edge_case_rows())
    assert_preserves_other_columns(scored_rows, "passages", "score")


def test_job_is_accurate_on_held_out_data_without_label_leakage(
    spark, large_data, tmp_path
):
    """Use the large sample: smaller ones have too few toxic examples to learn the vocabulary of all four languages."""
    labels_pdf = pd.read_parquet(f"{large_data}/labels.parquet")
    is_held_out = labels_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    scores_pdf = (
        queries.toxicity_scores(spark, large_data).toPandas().sort_values("doc_id")
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(labels_pdf)
    assert set(held_out_pdf.doc_id) == set(labels_pdf.doc_id[is_held_out])
    assert (
        roc_auc(held_out_pdf.score, held_out_pdf.toxic) > 0.9
        and (held_out_pdf.predicted == held_out_pdf.toxic).mean() > 0.98
    )
    # Many low-quality documents are labelled toxic even though they no longer contain any toxic words.
    high_quality_pdf = held_out_pdf[held_out_pdf.quality == 1]
    assert roc_auc(high_quality_pdf.score, high_quality_pdf.toxic) > 0.99

    labels_pdf.assign(
        toxic=labels_pdf.toxic.where(~is_held_out, 1 - labels_pdf.toxic)
    ).to_parquet(tmp_path / "labels.parquet")
    pd.read_parquet(f"{large_data}/documents.parquet").to_parquet(
        tmp_path / "documents.parquet"
    )
    rescored_pdf = (
        queries.toxicity_scores(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    )
    assert list(rescored_pdf.score) == list(scores_pdf.score)


def test_model_without_training_data_predicts_non_toxic(spark):
    model = ToxicityModel.fit(
        corpus(spark, []), create_local_df(spark, [], "doc_id long, toxic int")
    )
    assert model.apply(corpus(spark, [])).isEmpty()
    assert model.apply(corpus(spark, [(1, INSULTS, None)])).first().score < 0.5
