"""Find word windows that occur in multiple texts, ignoring differences in whitespace.

A window's anchor is the minimum hash of its word n-grams. Identical windows therefore have identical anchors,
and consecutive windows with the same anchor are stored as one row. Only windows whose anchor occurs in
multiple texts are shuffled. They are compared by 64-bit fingerprints, so there are no false negatives.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    pmod,
    struct,
    xxhash64,
)

from returnlens.llm.batches import (
    to_byte_buffer,
    lists_from_offsets,
    as_numpy,
    lengths_to_offsets,
    concat_ranges,
    rebatch,
    mix64,
    window_hashes,
)
from returnlens.llm.tables import Store, broadcast_if_small

# Approximate window counts per salted part of one anchor, and per bundle (a hash bucket of parts).
WINDOWS_PER_PART = 2**16
WINDOWS_PER_BUNDLE = 2**17

# Small enough for each batch's arrays to fit in the CPU cache.
_PIECE_BYTES = 2**19

_RUN_SCHEMA = "number long, start int, windows int, anchor long"
_CANDIDATE_SCHEMA = (
    "number long, start int, bundle long, crowded boolean, fingerprints array<long>"
)
_MATCH_SCHEMA = "number long, start int, windows int, shared boolean, fingerprint long"


def find_shared_windows(texts: DataFrame, width: int, store: Store) -> DataFrame:
    """Return runs of windows shared across texts as ``number`` (text id), ``start`` (word offset), ``windows`` (count).

    ``texts`` must have a unique ``number`` and a non-null ``text``. Hot anchors are salted into parts.
    Each part emits its fingerprints, so a window that is unique within its part can still match other parts.
    """
    candidates = _find_candidate_runs(texts, width, store)
    matches = store(
        candidates.groupBy("bundle").applyInArrow(_match_windows, _MATCH_SCHEMA)
    )
    by_fingerprint = matches.where(col("fingerprint").isNotNull()).groupBy(
        "fingerprint"
    )
    shared_fingerprints = by_fingerprint.agg(
        (bool_or("shared") | _in_multiple_texts()).alias("found")
    ).where("found")
    cross_part_matches = matches.where(~col("shared")).join(
        shared_fingerprints, "fingerprint", "semi"
    )
    return (
        matches.where("shared")
        .unionByName(cross_part_matches)
        .select("number", "start", "windows")
    )


def _in_multiple_texts() -> Column:
    return F.min("number") != F.max("number")


def _find_candidate_runs(texts: DataFrame, width: int, store: Store) -> DataFrame:
    """Return runs whose anchor occurs in multiple texts, with their ``fingerprints`` and ``bundle`` grouping key."""
    runs = store(texts.mapInArrow(partial(_anchored_runs, width=width), _RUN_SCHEMA))
    anchor_counts = runs.groupBy("anchor").agg(
        F.sum("windows").alias("peers"), _in_multiple_texts().alias("tied")
    )
    shared_anchors = store(anchor_counts.where("tied").drop("tied"))
    n_bundles = math.ceil(
        (shared_anchors.agg(F.sum("peers")).first()[0] or 1) / WINDOWS_PER_BUNDLE
    )
    n_parts = ceil(col("peers") / WINDOWS_PER_PART)
    bundle = pmod(
        xxhash64("anchor", pmod(xxhash64("number", "start"), n_parts)), n_bundles
    )
    run = struct(
        "start", "windows", bundle.alias("bundle"), (n_parts > 1).alias("crowded")
    )
    runs_by_text = store(
        runs.join(broadcast_if_small(shared_anchors), "anchor")
        .groupBy("number")
        .agg(collect_list(run).alias("runs"))
    )
    candidate_texts = texts.join(
        broadcast_if_small(runs_by_text.select("number")), "number"
    ).join(runs_by_text.hint("merge"), "number")
    return candidate_texts.mapInArrow(
        partial(_fingerprint_runs, width=width), _CANDIDATE_SCHEMA
    )


def _hash_windows(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ``width``-word window in the concatenated texts, and the texts' word offsets.

    Words are delimited by ASCII whitespace and hashed in place, eight bytes at a time.
    """
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
    )
    padded = np.concatenate([data, np.full(8, ord(" "), np.uint8)])
    is_whitespace = (padded == ord(" ")) | (
        (padded >= ord("\t")) & (padded <= ord("\r"))
    )
    word_bounds = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = word_bounds[::2] + 1
    lengths = word_bounds[1::2] - word_bounds[::2]
    chunks = np.ndarray(len(data), "<u8", padded, strides=1)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return mix64(
            chunks[positions]
            << (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
        ) + remaining_bytes.view(np.uint64)

    hashes = hash_chunks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        mix64(
            hash_chunks(
                starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
            )
        ),
    )
    return window_hashes(hashes, width).view(np.int64), starts.searchsorted(offsets)


def _anchored_runs(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows with the same anchor. Windows never cross text boundaries."""
    ngram_size = max(1, width // 4)
    for batch in rebatch(batches, _PIECE_BYTES):
        minimizers, offsets = _hash_windows(batch["text"], ngram_size)
        covered = ngram_size
        while covered < width:
            step = min(covered - ngram_size + 1, width - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
        anchors = minimizers[concat_ranges(offsets[:-1], window_counts)]
        window_offsets = lengths_to_offsets(window_counts)
        bounds = np.union1d(
            np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, window_offsets
        )
        row_idx = window_offsets.searchsorted(bounds[:-1], "right") - 1
        yield pa.record_batch(
            {
                "number": as_numpy(batch["number"])[row_idx],
                "start": (bounds[:-1] - window_offsets[row_idx]).astype(np.int32),
                "windows": np.diff(bounds).astype(np.int32),
                "anchor": anchors[bounds[:-1]],
            }
        )


def _fingerprint_runs(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Explode ``runs`` into one row per run, with the fingerprints of its windows."""
    for batch in rebatch(batches, _PIECE_BYTES):
        hashes, offsets = _hash_windows(batch["text"], width)
        row_idx = np.repeat(
            np.arange(batch.num_rows), as_numpy(batch["runs"].value_lengths())
        )
        starts, window_counts, bundle, is_hot = map(
            as_numpy, batch["runs"].flatten().flatten()
        )
        yield pa.record_batch(
            {
                "number": as_numpy(batch["number"])[row_idx],
                "start": starts,
                "bundle": bundle,
                "crowded": is_hot,
                "fingerprints": lists_from_offsets(
                    lengths_to_offsets(window_counts),
                    hashes[concat_ranges(offsets[row_idx] + starts, window_counts)],
                ),
            }
        )


def _match_windows(bundle: pa.Table) -> pa.Table:
    """Return runs of windows shared by a bundle's texts, then individual hot-anchor windows for cross-part matching."""
    text_ids, starts, is_hot = (
        as_numpy(bundle[name]) for name in ("number", "start", "crowded")
    )
    fingerprint_lists = bundle["fingerprints"].combine_chunks()
    fingerprints = fingerprint_lists.flatten()
    window_counts = as_numpy(fingerprint_lists.value_lengths())
    window_text_ids = np.repeat(text_ids, window_counts)
    window_idx = concat_ranges(np.zeros_like(window_counts), window_counts)

    group_ids = as_numpy(fingerprints.dictionary_encode().indices)
    representative_idx = np.zeros(group_ids.max() + 1, np.int64)
    group_is_shared = np.zeros(group_ids.max() + 1, bool)
    representative_idx[group_ids] = np.arange(len(group_ids))
    group_is_shared[
        group_ids[window_text_ids != window_text_ids[representative_idx][group_ids]]
    ] = True
    is_shared = group_is_shared[group_ids]

    continues_run = is_shared & np.roll(is_shared, 1) & (window_idx > 0)
    run_starts = np.flatnonzero(is_shared & ~continues_run)
    run_ends = np.flatnonzero(is_shared & ~np.roll(continues_run, -1))
    should_emit = ~is_shared
    should_emit[representative_idx] = True
    fingerprint_idx = np.flatnonzero(np.repeat(is_hot, window_counts) & should_emit)
    output_idx = np.concatenate([run_starts, fingerprint_idx])
    return pa.table(
        {
            "number": window_text_ids[output_idx],
            "start": (
                np.repeat(starts, window_counts)[output_idx] + window_idx[output_idx]
            ).astype(np.int32),
            "windows": np.concatenate(
                [run_ends - run_starts + 1, np.ones_like(fingerprint_idx)]
            ).astype(np.int32),
            "shared": is_shared[output_idx],
            "fingerprint": pa.concat_arrays(
                [
                    pa.nulls(len(run_starts), pa.int64()),
                    fingerprints.take(fingerprint_idx),
                ]
            ),
        }
    )
