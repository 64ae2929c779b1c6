"""All addresses, numbers and credentials in this module are synthetic test data."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from returnlens.llm import queries
from returnlens.llm.pii import PiiModel
from returnlens.llm.pii_examples import generate_examples
from tests.llm.corpora import (
    assert_preserves_other_columns,
    assert_no_python_udfs,
    corpus,
    edge_case_rows,
    read_table_rows,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def model(spark) -> PiiModel:
    return PiiModel.fit(generate_examples(spark))


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 10 <= len(digits) <= 15


def find_validated_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        [(kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])],
        key=lambda span: span[1],
    )


def test_certain_spans_match_reference_patterns(spark, model):
    rng = random.Random(2)
    fragments = [
        "a@b.c",
        "4111 1111 1111 1111",
        "1.2.3.4",
        "+1 (555) 010-0199",
        "256",
        "007",
        *"@.+_- 1x\n🎁",
    ]
    texts = [
        "".join(rng.choices(fragments, k=length))
        for length in [*range(60), *[12] * 200, 2000]
    ]
    rows = model.apply(
        corpus(spark, edge_case_rows() + [(1, text, None) for text in texts])
    ).collect()
    assert len(rows) == len(edge_case_rows()) + len(texts)
    for row in rows:
        assert sorted(
            (span.kind, span.start, span.end) for span in row.spans if span.certain
        ) == sorted(find_validated_spans(row.text))
        redacted_offsets = {
            offset for span in row.spans for offset in range(span.start, span.end)
        }
        remaining_text = "".join(
            char
            for offset, char in enumerate(row.text or "")
            if offset not in redacted_offsets
        )
        assert re.sub(r"\[[A-Z_]+\]", "", row.redacted) == remaining_text
    assert_preserves_other_columns(rows, "spans", "redacted")


def test_redaction_uses_context_and_handles_long_inputs(spark, model):
    expected_redactions = {
        "🎁 write to jo@example.org or call 2025550147 now": "🎁 write to [EMAIL] or call [PHONE] now",
        "it is jo [at] example [dot] org, (202) 555-0147": "it is [EMAIL], [PHONE]",
        "my SSN is 219-49-9999 and password=hunter2x9": "my SSN is [NATIONAL_ID] and password=[SECRET]",
        "pay DE89 3704 0044 0532 0130 00 from 2001:db8:85a3::370": "pay [IBAN] from [IP]",
    }
    non_pii_texts = [
        "your order 2025550147 left on 2024-03-12",
        "version 10.0.19041.12, commit " + "3f9a" * 10,
    ]
    non_pii_texts += [
        "7" * 200_000,
        "@ " + "a" * 200_000,
        "1 " * 100_000,
        "see page 12 and " * 5000,
    ]
    expected_redactions |= {text: text for text in non_pii_texts}
    redacted_df = model.apply(
        corpus(spark, [(1, text, None) for text in expected_redactions])
    )
    assert dict(redacted_df.select("text", "redacted").collect()) == expected_redactions
    assert_no_python_udfs(redacted_df)


def test_detection_is_accurate_on_held_out_sentences(spark, model):
    rows = model.apply(
        generate_examples(spark, 1000, seed=7).withColumn("truth", col("spans"))
    ).collect()
    positives_correct = [
        row.truth == [(span.kind, span.start, span.end) for span in row.spans]
        for row in rows
        if row.truth
    ]
    negatives_correct = [not row.spans for row in rows if not row.truth]
    assert sum(positives_correct) > 0.95 * len(positives_correct) and sum(
        negatives_correct
    ) > 0.95 * len(negatives_correct)


def test_job_counts_hashes_and_lists_certain_spans(spark, small_data):
    rows_by_doc_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, small_data).collect()
    }
    for doc in read_table_rows(small_data, "documents"):
        spans, row = find_validated_spans(doc["text"]), rows_by_doc_id.pop(
            doc["doc_id"]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not rows_by_doc_id


def test_empty_corpus_returns_no_rows(spark, model):
    assert model.apply(corpus(spark, [])).isEmpty()
