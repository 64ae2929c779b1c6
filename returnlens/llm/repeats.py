"""Exact substring deduplication using distributed prefix doubling on a sparse suffix array.

One row per byte would shuffle many times the corpus size in each step, so only suffixes at anchors are
sorted. An anchor is the minimizer of a range of text, so identical passages have identical anchors, and
the phrases between anchors form the alphabet. Each window of ``min_bytes`` is assigned to its first
anchor and contains that anchor's core: the phrases covered by all of the anchor's windows.

1. Rank the suffixes by their first two phrases, then sort rank pairs at doubling offsets and rerank
   them. A suffix is finished once its rank is unique or the compared prefix covers its core.
2. Two windows are equal if their cores have the same rank and their flanks (the bytes on either side of
   the core) match. Comparing flanks gives byte-exact repeat boundaries.

Phrases and flanks are compared by 64-bit fingerprints, so there are no false negatives. A false positive
requires a hash collision in every part where two windows differ.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    lead,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    substr,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from returnlens.llm.batches import (
    GOLDEN_RATIO_64,
    to_byte_buffer,
    as_numpy,
    concat_ranges,
    rebatch,
    mix64,
)
from returnlens.llm.expressions import let, text_or_empty
from returnlens.llm.shared_words import find_shared_windows
from returnlens.llm.tables import (
    Store,
    broadcast_if_small,
    checkpoint,
    numbered,
    scratch,
    unique_column_name,
)

# Approximate suffix counts per salted part of one rank, and per bundle (a hash bucket of parts).
SUFFIXES_PER_PART = 2048
SUFFIXES_PER_BUNDLE = 4096

_SUFFIX_SCHEMA = "number long, position int, core_phrases int, rank long"
_MATCH_SCHEMA = "number long, start int, windows int, repeated boolean, digest binary"
_FLANK_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("number", "core"), pa.int64()),
        **dict.fromkeys(("part", "start", "lead", "windows"), pa.int32()),
        "flanks": pa.binary(),
    }
)

# Sentinel part number for a core with too few suffixes to need salting.
_WHOLE = -1


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, report_words: int | None = None
) -> DataFrame:
    """Add ``spans`` (maximal repeated byte ranges of the UTF-8 text) and ``kept_bytes`` (the remaining bytes).

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs elsewhere in the input,
    including overlapping occurrences in the same text. All occurrences are removed, and matches never cross
    document boundaries. Spans have ``start`` and exclusive ``end`` byte offsets and may split a character.

    If ``report_words`` is set, also add ``shared_passages``: the maximal ranges covered by windows of that
    many words that also occur in another row, regardless of byte length or whitespace. Their ``start`` and
    exclusive ``end`` are word offsets. They are informational and do not affect what is removed.

    Every row is returned and treated as a separate document regardless of its id, so duplicate rows match
    each other. Null text is treated as empty, and long texts are never truncated.
    """
    if min_bytes < 2:
        raise ValueError("A repeat has at least two bytes.")
    if report_words is not None and report_words < 1:
        raise ValueError("A passage has at least one word.")
    rows = numbered(docs)
    text_bytes = text_or_empty("row.text").cast("binary")
    texts = rows.select("number", text_bytes.alias("text")).where(
        octet_length("text") >= min_bytes
    )
    with scratch(docs.sparkSession, "repeats") as store:
        tied_suffixes = _sort_suffixes(texts, min_bytes, store)
        spans = checkpoint(
            _merge_windows(
                _find_repeated_windows(texts, tied_suffixes, min_bytes, store),
                min_bytes,
            ),
            "repeat-spans",
        )

    spans_col = unique_column_name(docs, "cuts")
    passages_col = unique_column_name(docs, "passages")
    new_columns = {
        "spans": col(spans_col),
        "kept_bytes": _remove_spans(text_or_empty().cast("binary"), col(spans_col)),
    }
    joined = _join_spans(rows, spans, spans_col)
    if report_words is not None:
        joined = _join_spans(
            joined, _find_shared_passages(rows, report_words), passages_col
        )
        new_columns["shared_passages"] = col(passages_col)
    return (
        joined.select("row.*", *joined.drop("number", "row").columns)
        .withColumns(new_columns)
        .drop(spans_col, passages_col)
    )


def _find_shared_passages(rows: DataFrame, min_words: int) -> DataFrame:
    texts = rows.select("number", text_or_empty("row.text").alias("text"))
    with scratch(rows.sparkSession, "shared-words") as store:
        return checkpoint(
            _merge_windows(find_shared_windows(texts, min_words, store), min_words),
            "shared-passages",
        )


def _join_spans(rows: DataFrame, spans: DataFrame, output_col: str) -> DataFrame:
    """Left-join ``spans`` to the numbered rows as ``output_col``, defaulting to an empty array."""
    spans_or_empty = coalesce("spans", array().cast(spans.schema["spans"].dataType))
    return (
        rows.join(broadcast_if_small(spans), "number", "left")
        .withColumn(output_col, spans_or_empty)
        .drop("spans")
    )


@dataclass(frozen=True)
class _Anchors:
    """Anchors of the suffixes to sort, with their byte offsets, phrase, head and core ends, and window ranges."""

    at: np.ndarray
    phrase_end: np.ndarray
    head_end: np.ndarray
    core_end: np.ndarray
    core_phrases: np.ndarray
    first_window: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, text: bytes, min_bytes: int) -> "_Anchors":
        minimizer_width = max(1, min_bytes // 4)
        ngram_size = min(8, minimizer_width)
        ngrams = np.ndarray(
            len(text) - ngram_size + 1, "<u8", text + bytes(8), strides=1
        ) << np.uint64(64 - 8 * ngram_size)
        # Pack the hash in the high bits and the position in the low bits, so the leftmost n-gram wins hash ties.
        minimizers = (
            ngrams * GOLDEN_RATIO_64 & np.uint64(0xFFFFFFFF_00000000)
        ) | np.arange(len(ngrams), dtype=np.uint64)
        covered = 1
        while covered < minimizer_width:
            step = min(covered, minimizer_width - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        bounds = np.concatenate(
            [
                [0],
                (minimizers[1:] != minimizers[:-1]).nonzero()[0] + 1,
                [len(minimizers)],
            ]
        )
        offsets = minimizers[bounds[:-1]].astype(np.int32)
        # A window's first and last anchors are always at least this far apart.
        core_bytes = min_bytes - ngram_size - 2 * (minimizer_width - 1)
        indices = _downsample_periodic_anchors(text, offsets, min_bytes)
        core_end_idx = np.minimum(
            offsets.searchsorted(offsets[indices] + core_bytes), len(offsets) - 1
        )
        window_counts = (
            np.minimum(bounds[indices + 1], len(text) - min_bytes + 1) - bounds[indices]
        )
        return cls(
            offsets[indices],
            offsets[indices + 1],
            offsets[np.minimum(indices + 2, core_end_idx)],
            offsets[core_end_idx],
            core_end_idx - indices,
            bounds[indices],
            window_counts,
        )


def _downsample_periodic_anchors(
    text: bytes, offsets: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return indices of anchors that start a phrase, keeping one per ``min_bytes`` in a periodic run's interior.

    Padding and separator lines produce one anchor per period, up to one per byte. Interior anchors of such
    a run have identical phrases and windows, so the retained ones still tie, find the same matches and
    cover every byte. All anchors near the run's ends are kept, within the extent of a core and its second half.
    """
    gaps = offsets[1:] - offsets[:-1]
    keep_mask = np.ones(len(gaps), bool)
    run_bounds = np.concatenate(
        [[0], (gaps[1:] != gaps[:-1]).nonzero()[0] + 1, [len(gaps)]]
    )
    run_offsets = offsets[run_bounds]
    for run in (run_offsets[1:] - run_offsets[:-1] > 3 * min_bytes).nonzero()[0]:
        start = run_offsets[run]
        end = run_offsets[run + 1]
        period = gaps[run_bounds[run]]
        if text[start : end - period] == text[start + period : end]:
            start_idx, end_idx = offsets.searchsorted(
                [start + min_bytes, end - 2 * min_bytes]
            )
            keep_mask[start_idx:end_idx] = (
                np.arange(end_idx - start_idx) % (min_bytes // period) == 0
            )
    return keep_mask.nonzero()[0]


def _sort_suffixes(texts: DataFrame, min_bytes: int, store_result: Store) -> DataFrame:
    """Return each text's ``suffixes`` (``position``, ``core``, ``peers``) that tie with others over their whole core."""
    with scratch(texts.sparkSession, "suffixes") as store:
        with scratch(texts.sparkSession, "phrases") as store_temp:
            phrases = store_temp(
                texts.mapInArrow(
                    partial(_extract_anchored_suffixes, min_bytes=min_bytes),
                    _SUFFIX_SCHEMA,
                )
            )
            ranked = store(
                phrases.join(
                    store_temp(_find_duplicate_keys(phrases, ["rank"])), "rank"
                )
            )
        depth, resolved = 2, []
        while True:
            is_resolved = col("core_phrases") <= depth
            suffix = struct(
                "position", xxhash64(lit(depth), "rank").alias("core"), "peers"
            )
            resolved.append(
                ranked.where(is_resolved).select("number", suffix.alias("suffix"))
            )
            if ranked.where(~is_resolved).isEmpty():
                break
            ranked, depth = _prefix_doubling_step(ranked, depth, store), 2 * depth
        by_text = reduce(DataFrame.union, resolved).groupBy("number")
        return store_result(by_text.agg(collect_list("suffix").alias("suffixes")))


def _find_duplicate_keys(suffixes: DataFrame, key: list[str]) -> DataFrame:
    """Return keys that occur more than once, with their counts. Hot keys are pre-aggregated before the shuffle."""
    return suffixes.groupBy(*key).agg(count("*").alias("peers")).where(col("peers") > 1)


def _prefix_doubling_step(ranked: DataFrame, depth: int, store: Store) -> DataFrame:
    """Rerank suffixes tied on ``depth`` phrases by twice as many (at most the whole core), keeping only ties.

    A suffix whose second half is already known to be unique is also unique, and the inner join drops it.
    """
    second_halves = ranked.select(
        "number", col("position").alias("ahead"), col("rank").alias("second")
    )
    rank_pairs = store(
        ranked.where(col("core_phrases") > depth)
        .withColumn("offset", least(lit(depth), col("core_phrases") - depth))
        .withColumn("ahead", col("position") + col("offset"))
        .join(second_halves, ["number", "ahead"])
        .select(
            "number",
            "position",
            "core_phrases",
            col("rank").alias("first"),
            "offset",
            "second",
        )
    )
    key = ["first", "offset", "second"]
    new_ranks = (
        _find_duplicate_keys(rank_pairs, key)
        .orderBy(*key)
        .withColumn("rank", monotonically_increasing_id())
    )
    return store(rank_pairs.join(new_ranks.hint("merge"), key).drop(*key))


def _find_repeated_windows(
    texts: DataFrame, tied_suffixes: DataFrame, min_bytes: int, store: Store
) -> DataFrame:
    """Return runs of repeated windows as ``number`` (text id), ``start`` (byte offset) and ``windows`` (count).

    Hot cores are salted into parts. Each part emits one digest per distinct window, so a window that is
    unique within its part is still detected as repeated if another part emits the same digest.
    """
    n_suffixes = tied_suffixes.agg(F.sum(size("suffixes"))).first()[0] or 1
    candidate_texts = texts.join(
        broadcast_if_small(tied_suffixes.select("number")), "number"
    ).join(tied_suffixes.hint("merge"), "number")
    flanks = candidate_texts.mapInArrow(
        partial(_extract_flanks, min_bytes=min_bytes), from_arrow_schema(_FLANK_SCHEMA)
    )
    bundle = pmod(xxhash64("core", "part"), math.ceil(n_suffixes / SUFFIXES_PER_BUNDLE))
    matches = store(
        flanks.withColumn("bundle", bundle)
        .groupBy("bundle")
        .applyInArrow(_match_flanks, _MATCH_SCHEMA)
    )
    duplicate_digests = _find_duplicate_keys(
        matches.where(col("digest").isNotNull()), ["digest"]
    )
    cross_part_matches = matches.where(~col("repeated")).join(
        duplicate_digests, "digest", "semi"
    )
    return (
        matches.where("repeated")
        .unionByName(cross_part_matches)
        .select("number", "start", "windows")
    )


def _merge_windows(runs: DataFrame, width: int) -> DataFrame:
    """Merge overlapping or adjacent runs into ``spans`` per text. A span ends at the running maximum end before the next."""
    by_start = Window.partitionBy("number").orderBy("start")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    last_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        runs.withColumn("end", col("start") + col("windows") + (width - 1))
        .select(
            "number", "start", prev_max_end.alias("reached"), last_end.alias("last_end")
        )
        .where(coalesce(col("start") > col("reached"), lit(True)))
        .withColumn("end", coalesce(lead("reached").over(by_start), "last_end"))
        .groupBy("number")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    def concat_gaps(text_bytes: Column) -> Column:
        starts = array_prepend(spans.end, 0)
        ends = array_append(spans.start, length(text_bytes))
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: substr(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(gaps, "").cast("binary")

    return let(data, concat_gaps)


def _extract_anchored_suffixes(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per anchored suffix, ranked by a hash of its head seeded with the first phrase's length."""
    for batch in rebatch(batches):
        core_phrases, ranks = [], []
        for text in batch["text"].to_pylist():
            anchors = _Anchors.of(text, min_bytes)
            core_phrases.append(anchors.core_phrases)
            heads = zip(
                anchors.at.tolist(),
                anchors.phrase_end.tolist(),
                anchors.head_end.tolist(),
            )
            ranks += [
                xxhash.xxh3_64_digest(text[start:end], phrase_end - start)
                for start, phrase_end, end in heads
            ]
        suffix_counts = np.array([len(phrase_counts) for phrase_counts in core_phrases])
        yield pa.record_batch(
            {
                "number": np.repeat(as_numpy(batch["number"]), suffix_counts),
                "position": concat_ranges(
                    np.zeros_like(suffix_counts), suffix_counts
                ).astype(np.int32),
                "core_phrases": np.concatenate(core_phrases).astype(np.int32),
                "rank": np.frombuffer(b"".join(ranks), np.int64),
            }
        )


def _extract_flanks(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """For each tied suffix, emit the bytes its windows cover before the core (``lead`` bytes) and after it."""

    def iter_flank_rows(
        text_id: int, text: bytes, suffixes: pa.StructArray
    ) -> Iterator[tuple]:
        anchors = _Anchors.of(text, min_bytes)
        positions, cores, peer_counts = map(as_numpy, suffixes.flatten())
        n_parts = -(-peer_counts // SUFFIXES_PER_PART)
        salt_hashes = mix64(
            positions.astype(np.uint64) * GOLDEN_RATIO_64 + np.uint64(text_id)
        ).astype(np.int64)
        parts = np.where(n_parts > 1, salt_hashes % n_parts, _WHOLE)
        anchor_fields = np.array(
            [anchors.first_window, anchors.at, anchors.core_end, anchors.windows]
        )
        for core, part, start, core_start, core_end, n_windows in zip(
            cores.tolist(), parts.tolist(), *anchor_fields[:, positions].tolist()
        ):
            if n_windows > 0:
                flanks = (
                    text[start:core_start]
                    + text[core_end : start + n_windows + min_bytes - 1]
                )
                yield text_id, core, part, start, core_start - start, n_windows, flanks

    rows = (
        row
        for batch in batches
        for text_id, text, suffixes in zip(
            batch["number"], batch["text"], batch["suffixes"]
        )
        for row in iter_flank_rows(text_id.as_py(), text.as_py(), suffixes.values)
    )
    while chunk := list(islice(rows, SUFFIXES_PER_BUNDLE)):
        yield pa.record_batch(list(zip(*chunk)), schema=_FLANK_SCHEMA)


def _match_flanks(bundle: pa.Table) -> pa.Table:
    """Find duplicate windows in a bundle: those with the same core, core offset and flanks."""
    text_ids, cores, parts, starts, lead_lengths, window_counts = (
        as_numpy(bundle[name]) for name in _FLANK_SCHEMA.names[:-1]
    )
    data, offsets = to_byte_buffer(bundle["flanks"].combine_chunks())
    row_idx = np.repeat(np.arange(len(window_counts)), window_counts)
    window_idx = concat_ranges(np.zeros_like(window_counts), window_counts)
    flank_starts = offsets[row_idx] + window_idx
    flank_ends = (offsets[1:] - window_counts + 1)[row_idx] + window_idx
    seeds = mix64(((cores + lead_lengths)[row_idx] - window_idx).astype(np.uint64))
    keys = _substring_hashes(data, flank_starts, flank_ends) + seeds

    order = keys.argsort()
    equals_next = np.diff(keys[order]) == 0
    is_later_occurrence, is_repeated = np.zeros((2, len(keys)), bool)
    is_later_occurrence[order[1:][equals_next]] = is_repeated[
        order[:-1][equals_next]
    ] = True
    is_repeated |= is_later_occurrence

    continues_run = is_repeated & np.roll(is_repeated, 1) & (window_idx > 0)
    run_starts = np.flatnonzero(is_repeated & ~continues_run)
    run_ends = np.flatnonzero(is_repeated & ~np.roll(continues_run, -1))
    digest_idx = np.flatnonzero((parts != _WHOLE)[row_idx] & ~is_later_occurrence)
    flank_bytes = data.tobytes()
    digests = [
        xxhash.xxh3_128_digest(flank_bytes[start:end], seed)
        for start, end, seed in zip(
            flank_starts[digest_idx].tolist(),
            flank_ends[digest_idx].tolist(),
            seeds[digest_idx].tolist(),
        )
    ]
    output_idx = np.concatenate([run_starts, digest_idx])
    return pa.table(
        {
            "number": text_ids[row_idx[output_idx]],
            "start": (starts[row_idx[output_idx]] + window_idx[output_idx]).astype(
                np.int32
            ),
            "windows": np.concatenate(
                [run_ends - run_starts + 1, np.ones_like(digest_idx)]
            ).astype(np.int32),
            "repeated": is_repeated[output_idx],
            "digest": pa.concat_arrays(
                [pa.nulls(len(run_starts), pa.binary()), pa.array(digests, pa.binary())]
            ),
        }
    )


def _substring_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute polynomial hashes of the substrings from a single prefix sum."""
    powers = np.cumprod(np.full(len(data) + 1, GOLDEN_RATIO_64))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[:-1], out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * powers[len(data) - starts]
