from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from returnlens.operators import oversampling
from returnlens.sources.tables import create_local_df
from tests import brute_force
from tests.brute_force import Z_COLUMNS


def allocation(matrix: pd.DataFrame) -> list[tuple[int, int, float, int]]:
    """Compute the expected ADASYN allocation, assuming returns are the minority class."""
    labels = matrix.returned.to_dict()
    majority_counts = Counter()
    for base_id, _, neighbour_id, _ in brute_force.find_nearest_neighbours(
        matrix[Z_COLUMNS]
    ):
        if labels[base_id] == 1:
            majority_counts[base_id] += labels[neighbour_id] == 0
    n_synthetic = len(matrix) - 2 * len(majority_counts)
    return [
        (base_id, m, m / 5, round(Fraction(m * n_synthetic, majority_counts.total())))
        for base_id, m in majority_counts.items()
    ]


def assert_between_neighbours(
    samples: pd.DataFrame, base_ids: pd.Series, matrix: pd.DataFrame
) -> None:
    ranks = {
        (base_id, neighbour_id): rank
        for base_id, rank, neighbour_id, _ in brute_force.find_nearest_neighbours(
            matrix[matrix.returned == 1][Z_COLUMNS]
        )
    }
    assert {ranks[pair] for pair in zip(base_ids, samples.neighbour_id)} == {
        1,
        2,
        3,
        4,
        5,
    }
    assert (
        samples.gap.between(0, 1, inclusive="left").all()
        and (samples.returned == 1).all()
    )
    assert samples.gap.mean() == pytest.approx(0.5, abs=0.05)
    base = matrix.loc[base_ids, Z_COLUMNS].to_numpy()
    neighbour = matrix.loc[samples.neighbour_id, Z_COLUMNS].to_numpy()
    np.testing.assert_allclose(
        samples[Z_COLUMNS],
        base + samples[["gap"]].to_numpy() * (neighbour - base),
        atol=1e-9,
    )


def make_1d_oversampler(
    spark, kept: list[float], returned: list[float]
) -> oversampling.Oversampler:
    labelled = [(0, value) for value in kept] + [(1, value) for value in returned]
    rows = [
        (transaction_id, label, *[float(value)] * len(Z_COLUMNS))
        for transaction_id, (label, value) in enumerate(labelled)
    ]
    schema = ", ".join(
        [
            "transaction_id bigint, returned int",
            *[f"{name} double" for name in Z_COLUMNS],
        ]
    )
    return oversampling.Oversampler(create_local_df(spark, rows, schema))


def test_adasyn_generates_many_samples_per_row_when_kept_is_minority_class(
    spark, monkeypatch
):
    monkeypatch.setattr(oversampling, "_COPIES_PER_RUN", 4)
    synthetic_df = make_1d_oversampler(
        spark, kept=[0, 1], returned=range(2, 22)
    ).adasyn()
    expected = [
        (base_id, copy_no, 0, 1 - base_id)
        for base_id in (0, 1)
        for copy_no in range(1, 10)
    ]
    assert (
        sorted(
            synthetic_df.select(
                "transaction_id", "copy_no", "returned", "neighbour_id"
            ).collect()
        )
        == expected
    )


def test_adasyn_generates_no_samples_for_well_separated_classes(spark, caplog):
    oversampler = make_1d_oversampler(spark, kept=range(100, 110), returned=range(6))
    assert {row.n_synthetic for row in oversampler.allocation.collect()} == {None}
    assert "No minority row has a majority neighbour" in caplog.text
    assert oversampler.class_report("smote", "adasyn").collect() == [
        ("original", 10, 6, 0),
        ("smote", 10, 10, 4),
        ("adasyn", 10, 6, 0),
    ]


def test_single_minority_row_yields_no_synthetic_samples(spark):
    oversampler = make_1d_oversampler(spark, kept=range(8), returned=[3.5])
    assert oversampler.smote().isEmpty() and oversampler.adasyn().isEmpty()
