"""Toxicity detection using maximal-scoring segments.

Terms are scored by log odds with a Dirichlet prior (Monroe et al., 2008). A linear scan finds all maximal
segments of a text (Ruzzo and Tompa, 1999). Segments are tested for significance against the extreme-value
distribution of scores in clean text (Karlin and Altschul, 1990), so long texts neither dilute toxic
passages nor inflate the false positive rate.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrow_udf,
    col,
    count,
    desc,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    size,
    sqrt,
    transform,
    when,
)

from returnlens.functions.common import total
from returnlens.llm.batches import (
    Tokens,
    lists_from_offsets,
    as_numpy,
    map_chunks,
    lengths_to_offsets,
    rebatch,
)
from returnlens.llm.calibration import LogisticCurve
from returnlens.llm.expressions import text_or_empty
from returnlens.llm.tables import broadcast_if_small, scratch, unique_column_name

# Per-word score penalty, which stops passages from extending across long runs of neutral words.
WORD_COST = 0.05

# Stem (prefix) length. Terms too rare to be significant fall back to the log odds of their stem.
STEM_CHARS = 5

_COUNT_BATCH_BYTES = 8 * 2**20

# Lexicon columns: a term's log odds for unseen text, and its leave-one-out log odds for clean and toxic training text.
_VIEWS = ("unseen", "without_clean", "without_toxic")


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of significant terms, a null distribution of segment scores, and a calibration curve.

    A clean text of ``n`` words has ``rate * n * exp(-decay * s)`` segments of score ``s`` or more on average.
    """

    lexicon: pa.Table
    significance: float = 0.05
    rate: float = 1.0
    decay: float = 1.0
    curve: LogisticCurve = LogisticCurve(intercept=-2.0)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        prior_count: float = 8.0,
        min_z: float = 4.0,
        max_terms: int = 100_000,
        significance: float = 0.05,
    ) -> "ToxicityModel":
        """Fit on all documents whose ``toxic`` label is 0 or 1, deduplicated by text and label.

        Each term gets ``prior_count`` pseudo-counts, split in proportion to class size. The lexicon keeps
        the top ``max_terms`` terms and stems by absolute z-score, among those that reach ``min_z``.
        The null distribution and calibration curve are fitted on leave-one-out scores. If either class
        is missing, all texts get the same score.
        """
        valid_labels = labels.where(col("toxic").isin(0, 1)).select(
            "doc_id", col("toxic").cast("int")
        )
        with scratch(docs.sparkSession, "toxicity") as materialize:
            texts = docs.select("doc_id", text_or_empty().alias("text"))
            labelled = texts.join(broadcast_if_small(valid_labels), "doc_id")
            examples = materialize(labelled.select("text", "toxic").distinct())
            counts = examples.mapInArrow(
                _count_terms, "term string, clean long, toxic long"
            ).groupBy("term")
            counts = materialize(
                counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            )
            model = cls(
                _build_lexicon(counts, prior_count, min_z, max_terms), significance
            )
            clean_scans, toxic_scans = (
                examples.where(col("toxic") == label).select(
                    "toxic", model._scan(lexicon_column).alias("scan")
                )
                for label, lexicon_column in enumerate(_VIEWS[1:])
            )
            scans = materialize(clean_scans.union(toxic_scans))
            return model._with_law(scans.where(col("toxic") == 0))._with_curve(scans)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add ``passages`` and ``score``, the probability that the text is toxic, without a shuffle.

        Each passage has zero-based word offsets ``start`` and ``end`` (exclusive), ``log_odds``, and
        ``surprise``: the negative log probability that a clean text of the same length has a segment
        scoring at least as high. Only ``text`` is read, and it is not truncated. Null or empty texts get
        no passages and the lowest score. Duplicate rows get the same score.
        """
        scan_column = unique_column_name(docs, "scan")
        return (
            docs.withColumn(scan_column, self._scan("unseen"))
            .withColumn(scan_column, self._with_surprise(col(scan_column)))
            .withColumn("passages", self._significant(col(scan_column)))
            .withColumn("score", self.curve.of_column(self._evidence(col(scan_column))))
            .drop(scan_column)
        )

    def _scan(self, lexicon_column: str) -> Column:
        """Return the ``n_words`` and maximal ``segments`` of ``text``, scored with the given lexicon column."""
        scan_chunk = partial(
            _scan_chunk,
            known=self.lexicon["term"],
            log_odds=as_numpy(self.lexicon[lexicon_column]),
        )

        @arrow_udf(
            "n_words long, segments array<struct<start: long, end: long, log_odds: double>>"
        )
        def scan(texts: pa.Array) -> pa.Array:
            return map_chunks(scan_chunk, texts)

        # Mark the UDF nondeterministic, or Spark inlines it into downstream filters and scans every text twice.
        return scan.asNondeterministic()(text_or_empty())

    def _with_surprise(self, scan: Column) -> Column:
        def add_surprise(segment: Column) -> Column:
            normalized = self.decay * segment.log_odds - log(self.rate * scan.n_words)
            # Far into the Gumbel tail, the p-value equals the expected count. Stay in log space to avoid underflow.
            surprise = when(normalized > 30, normalized).otherwise(
                -log(-expm1(-exp(-normalized)))
            )
            return segment.withField("surprise", surprise)

        return transform(scan.segments, add_surprise)

    def _significant(self, segments: Column) -> Column:
        return F.filter(
            segments, lambda segment: segment.surprise >= -math.log(self.significance)
        )

    def _evidence(self, segments: Column) -> Column:
        """Return log1p of Fisher's sum over significant passages, or of the maximum surprise if there are none."""
        fisher_sum = aggregate(
            self._significant(segments),
            lit(0.0),
            lambda acc, segment: acc + segment.surprise,
        )
        return log1p(greatest(fisher_sum, array_max(segments.surprise)))

    def _with_law(self, clean_df: DataFrame) -> "ToxicityModel":
        """Fit the null distribution's rate and decay on clean text, with one segment of score 1 as a prior."""
        segments = col("scan.segments")
        text_score = aggregate(
            segments, lit(0.0), lambda acc, segment: acc + segment.log_odds
        )
        n_words, n_segments, score_sum = clean_df.agg(
            total("scan.n_words"), total(size(segments)), total(text_score)
        ).first()
        return replace(
            self,
            rate=(n_segments + 1) / (n_words + 1),
            decay=round((n_segments + 1) / (score_sum + 1), 9),
        )

    def _with_curve(self, scans: DataFrame) -> "ToxicityModel":
        # Evidence is on a log scale, so rounding to two decimals leaves at most a few thousand buckets to collect.
        bucket = F.round(self._evidence(self._with_surprise(col("scan"))), 2).alias(
            "evidence"
        )
        counts = (
            scans.select(bucket, "toxic")
            .groupBy("evidence")
            .agg(F.sum("toxic"), count("*"))
        )
        return replace(
            self,
            curve=self.curve.refit(
                *np.array(sorted(counts.collect()), float).reshape(-1, 3).T
            ),
        )


def maximal_segments(
    sums_before: Sequence[float], sums_after: Sequence[float]
) -> list[tuple[int, int]]:
    """Return the first and last index of every maximal segment, in linear time.

    The arguments are the cumulative sums of a sequence just before and just after each positive score.
    Each candidate segment links to the nearest earlier one with a lower starting sum, which avoids rescanning.
    """
    segments = []
    for last, end_sum in enumerate(sums_after):
        first, prev = last, len(segments) - 1
        while True:
            while prev >= 0 and sums_before[segments[prev][0]] >= sums_before[first]:
                prev = segments[prev][2]
            if prev < 0 or sums_after[segments[prev][1]] >= end_sum:
                break
            first, _, link = segments[prev]
            del segments[prev:]
            prev = link
        segments.append((first, last, prev))
    return [(first, last) for first, last, _ in segments]


def _stems(terms: Tokens) -> Tokens:
    """Truncate terms to stems, adding a leading space so that stems cannot collide with whole terms."""
    stems = terms.renamed(pc.utf8_slice_codeunits(terms.vocabulary, 0, STEM_CHARS))
    return replace(stems, vocabulary=pc.utf8_replace_slice(stems.vocabulary, 0, 0, " "))


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the clean and toxic document frequencies of each term and stem, per batch."""
    for batch in rebatch(batches, _COUNT_BATCH_BYTES):
        terms = Tokens.terms(batch["text"])
        for tokens in (terms, _stems(terms)):
            ids, doc_indices, _ = tokens.postings()
            counts = np.bincount(
                2 * ids + as_numpy(batch["toxic"])[doc_indices],
                minlength=2 * len(tokens.vocabulary),
            )
            yield pa.record_batch(
                {"term": tokens.vocabulary, "clean": counts[::2], "toxic": counts[1::2]}
            )


def _build_lexicon(
    counts: DataFrame, prior_count: float, min_z: float, max_terms: int
) -> pa.Table:
    total_clean, total_toxic = counts.agg(total("clean"), total("toxic")).first()
    toxic_fraction = (total_toxic + 1) / (total_clean + total_toxic + 2)

    def log_odds_and_z(clean: Column, toxic: Column) -> tuple[Column, Column]:
        clean = greatest(clean, lit(0)) + prior_count * (1 - toxic_fraction)
        toxic = greatest(toxic, lit(0)) + prior_count * toxic_fraction
        log_odds = log(toxic / clean) - math.log(toxic_fraction / (1 - toxic_fraction))
        return log_odds, F.abs(log_odds) / sqrt(1 / clean + 1 / toxic)

    clean, toxic = col("clean"), col("toxic")
    stats = [
        log_odds_and_z(*pair)
        for pair in ((clean, toxic), (clean - 1, toxic), (clean, toxic - 1))
    ]
    scores = [
        when(z >= min_z, log_odds).otherwise(0.0).alias(name)
        for name, (log_odds, z) in zip(_VIEWS, stats)
    ]
    scored = counts.select("term", *scores, greatest(*[z for _, z in stats]).alias("z"))
    significant_terms = scored.where(
        (col("z") >= min_z) & lit(total_clean > 0 and total_toxic > 0)
    )
    return significant_terms.orderBy(desc("z"), "term").limit(max_terms).toArrow()


def _scan_chunk(
    texts: pa.Array, known: pa.ChunkedArray, log_odds: np.ndarray
) -> pa.Array:
    def lookup_log_odds(tokens: Tokens) -> np.ndarray:
        return np.append(log_odds, 0.0)[
            as_numpy(pc.index_in(tokens.vocabulary, known).fill_null(-1))
        ][tokens.ids]

    terms = Tokens.terms(texts)
    term_scores = lookup_log_odds(terms)
    # Use fixed-point millionths so that rounding in a text's cumulative sums does not depend on preceding texts.
    scores = np.rint(
        (
            np.where(term_scores != 0, term_scores, lookup_log_odds(_stems(terms)))
            - WORD_COST
        )
        * 1e6
    ).astype(np.int64)
    prefix_sums = lengths_to_offsets(scores)
    positive_indices = np.flatnonzero(scores > 0)
    sums_before = prefix_sums[positive_indices].tolist()
    sums_after = prefix_sums[positive_indices + 1].tolist()
    spans = [
        (start + first, start + last)
        for start, stop in pairwise(
            np.searchsorted(positive_indices, terms.offsets).tolist()
        )
        for first, last in maximal_segments(
            sums_before[start:stop], sums_after[start:stop]
        )
    ]
    first, last = positive_indices[np.array(spans, int).reshape(-1, 2).T]
    offsets = np.searchsorted(first, terms.offsets)
    text_starts = np.repeat(terms.offsets[:-1], np.diff(offsets))
    columns = [
        first - text_starts,
        last + 1 - text_starts,
        (prefix_sums[last + 1] - prefix_sums[first]) / 1e6,
    ]
    segments = pa.StructArray.from_arrays(columns, ["start", "end", "log_odds"])
    return pa.StructArray.from_arrays(
        [terms.lengths, lists_from_offsets(offsets, segments)], ["n_words", "segments"]
    )
