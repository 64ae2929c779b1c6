import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from returnlens.llm import alignment, near_duplicates, queries
from returnlens.llm.components import connected_components
from returnlens.llm.near_duplicates import (
    OrderMinHash,
    group_near_duplicates,
    word_hashes,
)
from returnlens.llm.tables import scratch
from returnlens.sources.tables import create_local_df
from tests.llm.corpora import (
    assert_preserves_other_columns,
    corpus,
    edge_case_rows,
    generate_text,
    read_table_rows,
)


def edit_distance(first: list, second: list) -> int:
    row = offsets = np.arange(len(second) + 1)
    second = np.array([hash(word) for word in second])
    for i, word in enumerate(first, 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (second != hash(word))))
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    words = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    word_counts, clusters = {
        doc_id: Counter(tokens) for doc_id, tokens in words.items()
    }, {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        min_len, max_len = sorted([len(words[a]), len(words[b])])
        if (
            5 * min_len >= 4 * max_len
            and 5 * (word_counts[a] & word_counts[b]).total() >= 4 * max_len
        ):
            if 5 * edit_distance(words[a], words[b]) <= max_len:
                merged_labels = {clusters[a], clusters[b]}
                clusters = {
                    doc_id: min(merged_labels) if label in merged_labels else label
                    for doc_id, label in clusters.items()
                }
    return clusters


def test_banded_alignment_matches_full_edit_distance(monkeypatch):
    monkeypatch.setattr(alignment, "_COLUMNS_PER_STEP", 4)
    monkeypatch.setattr(alignment, "_FIRST_BAND", 1)
    rng = random.Random(1)

    def apply_random_edits(words: list[int]) -> np.ndarray:
        words = list(words)
        for pos in rng.choices(range(50), k=rng.randrange(8)):
            words[pos : pos + rng.randrange(7)] = rng.choices(
                range(4), k=rng.randrange(7)
            )
        return np.array(words, np.uint32)

    for _ in range(100):
        query = rng.choices(range(4), k=rng.randrange(50))
        candidates = [apply_random_edits(query) for _ in range(rng.randint(1, 9))]
        distances = np.array(
            [edit_distance(query, candidate.tolist()) for candidate in candidates]
        )
        for margin in (0, -1, np.array(rng.choices(range(-2, 3), k=len(candidates)))):
            assert (
                alignment.within_edit_distance(
                    np.array(query), candidates, distances + margin
                )
                == (margin >= 0)
            ).all()


def test_sketches_are_sensitive_to_word_order_and_repetition():
    def sketch_similarity(first: str, second: str) -> float:
        sketcher = OrderMinHash(n_sketches=1000)
        return np.mean(
            sketcher.sketches(word_hashes(first))
            == sketcher.sketches(word_hashes(second))
        )

    prefix = generate_text(1, 1000)
    suffix = generate_text(2, 1000)
    assert sketch_similarity(f"{prefix} {suffix}", f"{prefix}\n{suffix.upper()}") == 1
    assert sketch_similarity(
        f"{prefix} {suffix}", f"{suffix} {prefix}"
    ) == pytest.approx(0.5, abs=0.06)
    assert sketch_similarity(prefix, f"{prefix} {prefix}") == pytest.approx(
        0.25, abs=0.06
    )


def test_clusters_match_brute_force_with_skewed_buckets(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_WORDS", 1200)
    template = generate_text(1, 70)
    words = generate_text(2, 400).split()
    texts = [f"{template} {generate_text(100 + n, 45)}" for n in range(30)]
    # These documents share little beyond the template, so most of their bucket representatives are not near-duplicates of them.
    texts += [f"{template} {generate_text(200 + n, 17)}" for n in range(5)]
    texts += [f"{generate_text(300 + n, 14 + n)} {'buy now ' * 45}" for n in range(20)]
    texts += [" ".join(words[start : start + 100]) for start in (0, 10, 20, 30, 41)]
    texts += [
        f"{generate_text(3, 50)} {generate_text(5, 50)}",
        f"{generate_text(5, 50)} {generate_text(3, 50)}",
        "Two words",
        "two  WORDS",
        "two",
    ]
    rows = [
        (doc_id, text, None) for doc_id, text in enumerate(texts)
    ] + edge_case_rows()
    rows += [
        (-7, edge_case_rows()[4][1].replace(" ta ", " changed "), None),
        (-8, edge_case_rows()[3][1], None),
    ]
    grouped = group_near_duplicates(corpus(spark, rows)).collect()

    edge_case_clusters = {
        -1: -3,
        -2: -3,
        -3: -3,
        None: -8,
        -8: -8,
        -5: -7,
        -7: -7,
        -6: -6,
    }
    assert {row.doc_id: row.class_id for row in grouped} == brute_force_clusters(
        dict(enumerate(texts))
    ) | edge_case_clusters
    assert all(
        row.kept == (row.doc_id == row.class_id) for row in grouped if row.doc_id != -6
    )
    duplicate_id_rows = sorted(
        (row.class_size, row.kept) for row in grouped if row.doc_id == -6
    )
    assert len(grouped) == len(rows) and duplicate_id_rows == [
        (1, True),
        (2, False),
        (2, True),
    ]
    assert_preserves_other_columns(grouped, "class_id", "class_size", "kept")


def test_job_matches_brute_force_clusters(spark, small_data):
    expected = brute_force_clusters(
        {row["doc_id"]: row["text"] for row in read_table_rows(small_data, "documents")}
    )
    assert (
        dict(
            queries.near_duplicate_classes(spark, small_data)
            .select("doc_id", "class_id")
            .collect()
        )
        == expected
    )


def test_each_long_chain_forms_one_connected_component(spark):
    chains = [list(range(40)), random.Random(2).sample(range(100, 140), 40)]
    edges = create_local_df(
        spark, [edge for chain in chains for edge in pairwise(chain)], "a long, b long"
    )
    with scratch(spark, "chains") as store:
        labels = dict(connected_components(edges, store).collect())
    first_labels, second_labels = (
        {labels.get(node, node) for node in chain} for chain in chains
    )
    assert (
        len(first_labels) == len(second_labels) == 1 and first_labels != second_labels
    )


def test_empty_corpus_returns_no_rows(spark):
    assert group_near_duplicates(corpus(spark, [])).isEmpty()
