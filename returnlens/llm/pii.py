"""PII detection and redaction, using boosted trees to classify candidate spans.

Detection and redaction are per-row Spark expressions and need no shuffle or Python worker.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    exists,
    explode,
    greatest,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from returnlens.llm.boosting import BoostedTrees
from returnlens.llm.calibration import LogisticCurve
from returnlens.llm.expressions import extract_spans, let, exclusive_scan, text_or_empty
from returnlens.llm.pii_candidates import (
    CONTEXT_PATTERNS,
    FEATURE_DIRECTIONS,
    candidates,
)

KINDS = tuple(CONTEXT_PATTERNS)

# Candidate decision thresholds, ordered so that ties resolve to the one closest to 0.5.
_THRESHOLDS = sorted(
    (percent / 100 for percent in range(10, 95, 5)),
    key=lambda threshold: abs(threshold - 0.5),
)


@dataclass(frozen=True)
class PiiModel:
    """Boosted-tree span classifier with probability calibration and a decision threshold per PII kind."""

    trees: BoostedTrees
    curve: LogisticCurve
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_candidates: int = 50_000,
        false_negative_cost: float = 2.0,
    ) -> "PiiModel":
        """Train on texts fully annotated with ``spans``, each with a ``kind``, ``start`` and ``end``.

        Samples up to ``max_candidates`` candidates by text hash. The trees are trained on 75% of the texts.
        The rest are held out to calibrate probabilities and select the lowest-cost threshold for each kind,
        where a false negative costs ``false_negative_cost`` times as much as a false positive.
        """
        candidate = col("found")

        def matches_candidate(span: Column) -> Column:
            overlap = least(span.end, candidate.end) - greatest(
                span.start, candidate.start
            )
            return (span.kind == candidate.kind) & (
                2 * overlap
                > greatest(span.end - span.start, candidate.end - candidate.start)
            )

        candidates_df = examples.select(
            xxhash64("text").alias("draw"),
            "spans",
            explode(let(text_or_empty(), candidates)).alias("found"),
        )
        labelled_df = candidates_df.select(
            "draw",
            coalesce(exists("spans", matches_candidate), lit(False)).alias("hit"),
            "found.*",
        )
        sample_df = labelled_df.select("draw", "hit", "kind", "features").orderBy(
            "draw", "features", "hit"
        )
        rows = sample_df.limit(max_candidates).collect()
        features = np.array([row.features for row in rows]).reshape(
            -1, len(FEATURE_DIRECTIONS)
        )
        labels, kinds = np.array([row.hit for row in rows], float), np.array(
            [row.kind for row in rows], str
        )
        held_out = np.array([row.draw % 4 == 0 for row in rows], bool)

        trees = BoostedTrees.fit(
            features[~held_out],
            labels[~held_out],
            FEATURE_DIRECTIONS,
            n_trees=60,
            depth=4,
        )
        margin, labels, kinds = (
            trees.margin(features[held_out]),
            labels[held_out],
            kinds[held_out],
        )
        curve = LogisticCurve().refit(margin, labels, np.ones(len(labels)))

        def select_threshold(kind: str) -> float:
            y_prob = curve.of(margin[kinds == kind])
            y_true = labels[kinds == kind]
            return min(
                _THRESHOLDS,
                key=lambda t: np.where(
                    y_prob >= t, 1 - y_true, false_negative_cost * y_true
                ).sum(),
            )

        return cls(trees, curve, {kind: select_threshold(kind) for kind in KINDS})

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add the detected PII ``spans`` and a ``redacted`` text with each span replaced by ``[KIND]``.

        Each span has ``start`` and exclusive ``end`` offsets in code points, a ``kind``, a ``probability`` and
        a ``certain`` flag, set for validated email addresses, IPv4 addresses, card numbers and international
        phone numbers. ``certain`` spans are always kept, even if they overlap. Other candidates must meet their
        kind's threshold and not be nested in another span. Spans are sorted by start, then longest first.

        All rows are preserved, and duplicate rows get identical results. Null text is treated as empty, and
        text is never truncated.
        """
        thresholds = create_map(
            *[lit(part) for entry in self.thresholds.items() for part in entry]
        )

        def score_candidate(candidate: Column) -> Column:
            probability = self.curve.of_column(
                self.trees.margin_column(candidate.features)
            )
            return candidate.dropFields("features").withField(
                "probability", when(candidate.certain, 1.0).otherwise(probability)
            )

        spans = transform(let(text_or_empty(), candidates), score_candidate)
        selected = F.filter(
            spans, lambda span: span.probability >= thresholds[span.kind]
        )
        annotated_df = docs.withColumn("spans", let(selected, _drop_nested_spans))
        return annotated_df.withColumn(
            "redacted", _redact(text_or_empty(), col("spans"))
        )


def _drop_nested_spans(spans: Column) -> Column:
    def sort_key(span: Column) -> Column:
        return struct(span.start, -span.end, -span.probability, span.alias("span"))

    def drop_nested(sorted_spans: Column) -> Column:
        prev_max_ends = exclusive_scan(sorted_spans.end, greatest)
        masked = zip_with(
            sorted_spans,
            prev_max_ends,
            lambda span, end: when(span.certain | (span.end > end), span),
        )
        return F.filter(masked, lambda span: span.isNotNull())

    return when(
        size(spans) > 1, let(sort_array(transform(spans, sort_key)).span, drop_nested)
    ).otherwise(spans)


def _redact(text: Column, spans: Column) -> Column:
    def build_gap(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), greatest(start, end).alias("end"))

    gap_starts = exclusive_scan(array_append(spans.end, 0), greatest)
    gaps = zip_with(gap_starts, array_append(spans.start, length(text)), build_gap)
    placeholders = transform(
        spans.kind, lambda kind: concat(lit("["), upper(kind), lit("]"))
    )
    segments = zip_with(
        extract_spans(text, gaps),
        placeholders,
        lambda gap, placeholder: concat_ws("", gap, placeholder),
    )
    return when(size(spans) > 0, array_join(segments, "")).otherwise(text)
