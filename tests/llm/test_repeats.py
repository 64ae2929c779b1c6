import hashlib
import random
from collections import Counter

import pytest

from returnlens.llm import queries, repeats, shared_words
from tests.llm.corpora import (
    assert_preserves_other_columns,
    corpus,
    edge_case_rows,
    generate_text,
    read_table_rows,
)


def brute_force_window_repeats(
    texts: list[str | None], width: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[offset : offset + width] for offset in range(len(data) - width + 1)]
        for data in encoded
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for data, doc_windows in zip(encoded, windows):
        spans = []
        for offset in (
            offset
            for offset, window in enumerate(doc_windows)
            if window_counts[window] > 1
        ):
            spans.append(
                (
                    spans.pop()[0] if spans and spans[-1][1] >= offset else offset,
                    offset + width,
                )
            )
        boundaries = [0, *[boundary for span in spans for boundary in span], len(data)]
        results.append(
            (
                spans,
                b"".join(
                    data[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                ),
            )
        )
    return results


def brute_force_word_repeats(
    texts: list[str | None], width: int
) -> list[list[tuple[int, int]]]:
    tokenized = [(text or "").encode().split() for text in texts]
    windows = [
        [
            tuple(words[offset : offset + width])
            for offset in range(len(words) - width + 1)
        ]
        for words in tokenized
    ]
    doc_freqs = Counter(
        window for doc_windows in windows for window in set(doc_windows)
    )
    results = []
    for doc_windows in windows:
        spans = []
        for offset in (
            offset for offset, window in enumerate(doc_windows) if doc_freqs[window] > 1
        ):
            spans.append(
                (
                    spans.pop()[0] if spans and spans[-1][1] >= offset else offset,
                    offset + width,
                )
            )
        results.append(spans)
    return results


def test_byte_repeats_match_brute_force_with_skew_and_edge_cases(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(repeats, "SUFFIXES_PER_PART", 3)
    monkeypatch.setattr(repeats, "SUFFIXES_PER_BUNDLE", 500)
    rng = random.Random(5)
    passage = generate_text(1, 900)
    starts = [rng.randrange(len(passage)) for _ in range(150)]
    texts = [
        f"{generate_text(start, 5)}{passage[start : start + rng.randint(25, 60)]}{generate_text(start + 1, start % 3)}"
        for start in starts
    ]
    texts += ["".join(rng.choices("ab", [12, 1], k=200)) for _ in range(10)]
    texts += ["x" * 40, "y" * 41, "zw" * 50, "é🎁" * 30 + "è", "q" * 39, "q" * 39]
    cleaned_rows = repeats.remove_repeats(
        corpus(spark, edge_case_rows() + [(7, text, None) for text in texts]), 40
    ).collect()

    assert len(cleaned_rows) == len(edge_case_rows()) + len(texts)
    assert [
        (row.spans, row.kept_bytes) for row in cleaned_rows
    ] == brute_force_window_repeats([row.text for row in cleaned_rows], 40)
    assert_preserves_other_columns(cleaned_rows, "spans", "kept_bytes")


def test_byte_repeats_match_brute_force_on_periodic_runs(spark):
    rng, texts = random.Random(6), []
    for unit in (" ", "=", "-+", "é", "abc", "0, 1, ", "0123456789"):
        # Use few distinct prefixes and suffixes so that runs of different lengths share their boundary windows.
        for length in (39, 40, 41, *rng.sample(range(42, 260), 12), 1000, 5000):
            run = (unit * length)[rng.randrange(len(unit)) :][:length]
            texts.append(
                f"{generate_text(rng.randrange(6), rng.choice([0, 9]))}{run}{generate_text(rng.randrange(6), 7)}"
            )
    texts += [
        f"{generate_text(7, 20)}{'#' * 3000}{'%' * 3000}!{'%' * 500}{generate_text(8, 20)}",
        "~" * 2000,
    ]
    texts += ["".join(f"--------{chr(48 + n)}|" for n in range(70))]
    cleaned_rows = repeats.remove_repeats(
        corpus(spark, [(1, text, None) for text in texts]), 40
    ).collect()
    assert [
        (row.spans, row.kept_bytes) for row in cleaned_rows
    ] == brute_force_window_repeats([row.text for row in cleaned_rows], 40)


@pytest.mark.parametrize("unit", [b" ", b"-=", b"spam "])
def test_padding_has_fewer_suffixes_to_sort_than_prose(unit):
    prose = generate_text(1, 50_000).encode()
    padding = unit * (len(prose) // len(unit))
    assert len(repeats._Anchors.of(padding, 400).at) < len(
        repeats._Anchors.of(prose, 400).at
    )


def test_job_matches_brute_force(spark, small_data):
    docs = read_table_rows(small_data, "documents")
    texts = [row["text"] for row in docs]
    expected = []
    for row, (spans, kept_bytes), passages in zip(
        docs,
        brute_force_window_repeats(texts, 400),
        brute_force_word_repeats(texts, 51),
    ):
        n_bytes = len(row["text"].encode())
        n_shared_words = sum(end - start for start, end in passages)
        expected.append(
            (
                row["doc_id"],
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
                n_shared_words,
            )
        )
    assert sorted(queries.repeated_passages(spark, small_data).collect()) == sorted(
        expected
    )


def test_job_reports_shared_passages_over_50_words_below_removal_threshold(
    spark, tmp_path
):
    passage = generate_text(1, 51)
    short_passage = generate_text(2, 50)
    intra_doc_repeat = generate_text(3, 51)
    texts = [
        f"a {passage} b",
        passage.replace(" ", "\n"),
        f"c {short_passage} d",
        short_passage,
        f"{intra_doc_repeat} e {intra_doc_repeat}",
        None,
    ]
    corpus(spark, [(n, text, None) for n, text in enumerate(texts)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(queries.repeated_passages(spark, str(tmp_path)).collect())
    assert [row.n_removed for row in rows] == [0] * len(texts)
    assert [row.n_shared_words for row in rows] == [51, 51, 0, 0, 0, 0]


def test_shared_passages_match_brute_force_with_skew_and_edge_cases(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(shared_words, "WINDOWS_PER_PART", 8)
    monkeypatch.setattr(shared_words, "WINDOWS_PER_BUNDLE", 100)
    rng = random.Random(7)
    words = generate_text(1, 900).split()
    starts = [rng.randrange(len(words)) for _ in range(150)]
    texts = [
        rng.choice([" ", "\t", " \r\n"]).join(words[start : start + rng.randint(9, 25)])
        for start in starts
    ]
    texts += [" ".join(rng.choices("ab", [5, 1], k=60)) for _ in range(10)]
    texts += [
        "x " * 12,
        " x" * 90,
        "y " * 90,
        "q " * 11,
        "q " * 11,
        "z\u00a0" * 30,
        "z\u00a0" * 30,
    ]
    texts += [
        "w " * 11 + "_" * offset + "!" + "_" * (25 - offset)
        for offset in [*range(26), 20]
    ]
    docs_df = corpus(spark, edge_case_rows() + [(7, text, None) for text in texts])
    rows = repeats.remove_repeats(docs_df, report_words=12).collect()

    assert len(rows) == len(edge_case_rows()) + len(texts)
    assert [row.shared_passages for row in rows] == brute_force_word_repeats(
        [row.text for row in rows], 12
    )


@pytest.mark.parametrize("texts", [[], [None, "", " ", "one two"]])
def test_short_texts_have_no_shared_passages(spark, texts):
    rows = repeats.remove_repeats(
        corpus(spark, [(1, text, None) for text in texts]), report_words=51
    ).collect()
    assert [row.shared_passages for row in rows] == [[]] * len(texts)


def test_empty_corpus_returns_no_rows(spark):
    assert repeats.remove_repeats(corpus(spark, [])).isEmpty()
