"""Document quality filtering with two hard limits and a boosted-tree classifier over text statistics."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from returnlens.llm.batches import (
    PUNCTUATION,
    Tokens,
    to_byte_buffer,
    as_numpy,
    map_chunks,
    segment_sums,
    mix64,
    window_hashes,
)
from returnlens.llm.boosting import BoostedTrees
from returnlens.llm.calibration import sigmoid
from returnlens.llm.expressions import text_or_empty
from returnlens.llm.tables import unique_column_name

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_letter_words",
    "n_short_words",
)

# Ratio features as (numerator, denominator, monotonic constraint): increasing (1), decreasing (-1) or none (0).
RATIOS = (
    ("n_symbols", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_upper_words", "n_words", -1),
    ("n_letter_words", "n_words", 1),
    ("n_short_words", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)

_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class QualityModel:
    """Boosted trees predicting the log odds of a high-quality document. Without trees, only the hard limits apply."""

    trees: BoostedTrees | None = None

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_rows: int = 30_000
    ) -> "QualityModel":
        """Train on up to ``max_rows`` documents with a ``quality`` label of 0 or 1, sampled by ID hash.

        Null labels and IDs are ignored. Returns a model without trees if either class is missing.
        """
        valid_labels = labels.where(col("quality").isin(0, 1)).select(
            "doc_id", "quality"
        )
        sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "quality").limit(
            max_rows
        )
        stats_df = (
            docs.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .select(
                "doc_id", "quality", cls()._measure(text_or_empty()).alias("counts")
            )
        )
        # Duplicate IDs can fan out the join, so apply the limit again.
        table = (
            stats_df.orderBy(xxhash64("doc_id"), "quality", "counts")
            .limit(max_rows)
            .toArrow()
            .flatten()
        )
        quality = as_numpy(table["quality"])
        if len(np.unique(quality)) < 2:
            return cls()
        features = _ratios({name: as_numpy(table[f"counts.{name}"]) for name in COUNTS})
        return cls(
            BoostedTrees.fit(features, quality, [direction for *_, direction in RATIOS])
        )

    def apply(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add the ``COUNTS``, ``quality_score``, ``base_failed`` and ``kept`` columns without a shuffle.

        ``base_failed`` flags texts with fewer than 20 words, or with over 30% of their words in 8-grams repeated
        within the text. ``kept`` flags the remaining texts that score at least ``min_score``. Null or empty text
        has zero counts and fails. Text is never truncated, and duplicate rows get identical results.
        """
        stats_col = unique_column_name(docs, "measures")
        too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col(
            "n_words"
        )
        return (
            docs.withColumn(stats_col, self._measure(text_or_empty()))
            .withColumns(
                {name: col(stats_col)[name] for name in (*COUNTS, "quality_score")}
            )
            .drop(stats_col)
            .withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
            .withColumn(
                "kept", ~col("base_failed") & (col("quality_score") >= min_score)
            )
        )

    def _measure(self, text: Column) -> Column:
        trees = self.trees

        def measure_chunk(texts: pa.Array) -> pa.Array:
            counts = _compute_text_stats(texts)
            score = (
                sigmoid(trees.margin(_ratios(counts))) if trees else np.ones(len(texts))
            )
            return pa.StructArray.from_arrays(
                [*map(counts.get, COUNTS), score], [*COUNTS, "quality_score"]
            )

        @arrow_udf(
            ", ".join([*(f"{name} long" for name in COUNTS), "quality_score double"])
        )
        def measure(texts: pa.Array) -> pa.Array:
            return map_chunks(measure_chunk, texts, _CHUNK_BYTES)

        # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and evaluate it twice.
        return measure.asNondeterministic()(text)


def _ratios(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [counts[num] / np.maximum(counts[denom], 1) for num, denom, _ in RATIOS]
    )


def _compute_text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Tokens.words(texts)
    lines = Tokens.of(pc.split_pattern(texts, "\n"))
    word_lengths = as_numpy(pc.utf8_length(words.vocabulary))
    data, offsets = to_byte_buffer(words.vocabulary)
    return {
        "n_words": words.lengths,
        "word_chars": words.total(word_lengths),
        "n_symbols": words.total(
            segment_sums(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), offsets)
        ),
        "n_dup_lines": lines.lengths
        - np.bincount(lines.postings()[1], minlength=len(texts)),
        "n_repeat_words": segment_sums(_in_repeated_window(words), words.offsets),
        "n_lines": lines.lengths,
        "n_upper_words": words.total(
            as_numpy(pc.utf8_is_upper(words.vocabulary)) & (word_lengths > 1)
        ),
        "n_letter_words": words.total(
            as_numpy(pc.utf8_is_alpha(pc.utf8_trim(words.vocabulary, PUNCTUATION)))
        ),
        "n_short_words": words.total(word_lengths <= 3),
    }


def _in_repeated_window(words: Tokens) -> np.ndarray:
    """Return a mask of the words covered by a window whose 64-bit hash is repeated within the same text."""
    doc_indices = words.owners
    hashes = window_hashes(words.ids, REPEAT_WINDOW)
    starts = np.flatnonzero(
        doc_indices[: len(hashes)] == doc_indices[REPEAT_WINDOW - 1 :]
    )
    keys = (
        hashes[starts]
        ^ mix64(np.arange(len(words.offsets), dtype=np.uint64))[doc_indices[starts]]
    )
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    covered = np.zeros(len(doc_indices), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return covered
