"""Banded, bit-parallel edit distance for word sequences (Myers, 1999).

A query is compared with several candidates at once, each packed into its own bit lane of a big integer.
"""

from collections.abc import Sequence

import numpy as np

_COLUMNS_PER_STEP = 64
_FIRST_BAND = 256
_BITS_AT_ONCE = 2**15


def within_edit_distance(
    query: np.ndarray, candidates: Sequence[np.ndarray], max_edits: np.ndarray
) -> np.ndarray:
    """Check whether each candidate's Levenshtein distance from ``query`` is at most its ``max_edits``.

    A narrow band resolves most true duplicates; only unresolved candidates are retried with wider bands.
    """
    length_diffs = np.array([len(query) - len(candidate) for candidate in candidates])
    is_match = np.zeros(len(candidates), bool)
    slack = _FIRST_BAND
    pending = np.array(
        sorted(
            np.flatnonzero(abs(length_diffs) <= max_edits), key=length_diffs.__getitem__
        ),
        int,
    )
    while len(pending):
        limits = np.minimum(abs(length_diffs) + slack, max_edits)
        n_lanes = 1 + _BITS_AT_ONCE // (limits[pending].max() + _COLUMNS_PER_STEP)
        for start in range(0, len(pending), n_lanes):
            lanes = pending[start : start + n_lanes]
            is_match[lanes] = _align_banded(
                query,
                [candidates[lane] for lane in lanes],
                length_diffs[lanes],
                limits[lanes],
            )
        pending = pending[(~is_match & (limits < max_edits))[pending]]
        slack = 8 * slack
    return is_match


def _align_banded(
    query: np.ndarray,
    candidates: Sequence[np.ndarray],
    length_diffs: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Slide the band down the DP matrices block by block, dropping each lane once its result is known.

    Distances are non-decreasing along the diagonal ending at a lane's final cell. Padding both sequences
    equally preserves their distance, so that diagonal can be checked after every step, even past its end.
    """
    upper_band = int((limits - length_diffs).max()) // 2
    lower_band = int((limits + length_diffs).max()) // 2
    width = (upper_band + lower_band + _COLUMNS_PER_STEP) // 8 * 8 + 8
    padded = np.zeros(
        (1 + len(candidates), max(len(query), *map(len, candidates)) + width), np.uint32
    )
    for row, words in zip(padded, (query, *candidates)):
        row[: len(words)] = words

    is_match, lanes = np.zeros(len(candidates), bool), np.arange(len(candidates))
    deltas, top_distance, row_offset, col_offset = (
        np.ones((len(candidates), width), np.int8),
        np.zeros(len(candidates), int),
        0,
        0,
    )
    while len(lanes):
        columns = padded[1 + lanes, col_offset : col_offset + _COLUMNS_PER_STEP].T
        deltas = _advance_columns(
            deltas,
            np.packbits(
                columns[:, :, None] == padded[0, row_offset : row_offset + width],
                -1,
                "little",
            ),
        )
        top_distance, col_offset = (
            top_distance + _COLUMNS_PER_STEP,
            col_offset + _COLUMNS_PER_STEP,
        )

        diag_row = col_offset + length_diffs[lanes] - row_offset
        within_limit = (diag_row < 0) | (
            top_distance + (deltas * (np.arange(width) < diag_row[:, None])).sum(axis=1)
            <= limits[lanes]
        )
        is_finished = col_offset + length_diffs[lanes] >= len(query)
        is_match[lanes] = within_limit & is_finished
        lanes, deltas, top_distance = (
            values[within_limit & ~is_finished]
            for values in (lanes, deltas, top_distance)
        )

        row_shift = max(0, col_offset - upper_band) - row_offset
        top_distance, row_offset = (
            top_distance + deltas[:, :row_shift].sum(axis=1),
            row_offset + row_shift,
        )
        deltas = np.concatenate(
            [deltas[:, row_shift:-1], np.ones((len(lanes), row_shift + 1), np.int8)],
            axis=1,
        )
    return is_match


def _advance_columns(deltas: np.ndarray, match_masks: np.ndarray) -> np.ndarray:
    """Advance each lane's vertical (row-to-row) deltas through the columns in ``match_masks``.

    The last bit of each lane is a guard bit, not a row. It stops carries from reaching the next lane.
    """

    def pack_bits(bits: np.ndarray) -> int:
        return int.from_bytes(np.packbits(bits, bitorder="little"), "little")

    first_row_mask = int.from_bytes(
        b"\1".ljust(deltas.shape[1] // 8, b"\0") * len(deltas), "little"
    )
    row_mask = (first_row_mask << deltas.shape[1] - 1) - first_row_mask
    vert_pos = pack_bits(deltas > 0) & row_mask
    vert_neg = pack_bits(deltas < 0)
    match_bytes = match_masks.tobytes()
    n_bytes = deltas.size // 8
    for start in range(0, len(match_bytes), n_bytes):
        match_or_neg = (
            int.from_bytes(match_bytes[start : start + n_bytes], "little") | vert_neg
        )
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = (
            (vert_neg | (row_mask ^ (diag_zero | vert_pos))) << 1
        ) | first_row_mask
        vert_pos = (
            ((vert_pos & diag_zero) << 1) | (row_mask ^ (diag_zero | horiz_pos))
        ) & row_mask
        vert_neg = horiz_pos & diag_zero & row_mask
    packed_deltas = np.frombuffer(
        vert_pos.to_bytes(n_bytes, "little") + vert_neg.to_bytes(n_bytes, "little"),
        np.uint8,
    )
    pos_bits, neg_bits = (
        np.unpackbits(packed_deltas, bitorder="little")
        .view(np.int8)
        .reshape(2, *deltas.shape)
    )
    return pos_bits - neg_bits
