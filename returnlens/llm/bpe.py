"""Byte-level BPE encoding and decoding, using a rank-ordered bucket queue with a hierarchical bitmap.

The distinct pre-tokens of a batch share one linked list of bytes and one queue, so the merges for each
rank are vectorized across all of them. The cost per byte does not grow with pre-token length.
"""

import base64
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from returnlens.llm.batches import (
    to_byte_buffer,
    lists_from_offsets,
    as_numpy,
    map_chunks,
    lengths_to_offsets,
)

# Pre-tokenization regex used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BATCH_BYTES = 16 * 2**20
_NO_MERGE = np.iinfo(np.int32).max


class RankQueue:
    """Bucket queue of positions keyed by merge rank. A tree of 64-bit words tracks the non-empty buckets."""

    def __init__(self, n_ranks: int) -> None:
        self._buckets = defaultdict(list)
        self._levels = [
            [0] * ((n_ranks >> shift) + 1)
            for shift in range(6, n_ranks.bit_length() + 6, 6)
        ]

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping positions with no merge."""
        mergeable = (ranks != _NO_MERGE).nonzero()[0]
        if not len(mergeable):
            return
        order = mergeable[ranks[mergeable].argsort()]
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)])
        ):
            if rank not in self._buckets:
                self._mark(rank)
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its sorted positions, using one find-first-set per level."""
        rank = 0
        for words in reversed(self._levels):
            rank = (rank << 6) + (words[rank] & -words[rank]).bit_length() - 1
        self._clear(rank)
        positions = np.concatenate(self._buckets.pop(rank))
        positions.sort()
        return rank, positions

    def _mark(self, bit: int) -> None:
        for words in self._levels:
            words[bit >> 6] |= 1 << (bit & 63)
            bit >>= 6

    def _clear(self, bit: int) -> None:
        for words in self._levels:
            words[bit >> 6] ^= 1 << (bit & 63)
            bit >>= 6
            if words[bit]:
                return


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer whose token ids are merge ranks. ``pairs`` holds the sorted lookup keys of all merges."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    pattern: str

    @classmethod
    def of(cls, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Build a tokenizer from tokens in rank order. They must include all 256 single bytes."""
        ranks = {token: rank for rank, token in enumerate(tokens)}
        merges = [
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        pairs, pair_ranks = np.array(
            [*sorted(merges), (np.iinfo(np.int64).max, _NO_MERGE)]
        ).T
        byte_ids = np.array([ranks[bytes([value])] for value in range(256)], np.int64)
        return cls(
            pa.array(tokens, pa.binary()),
            byte_ids,
            pairs.copy(),
            pair_ranks.astype(np.int32),
            pattern,
        )

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a local ``.tiktoken`` file (a base64 token and its rank per line). Only the driver needs the file."""
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls.of([by_rank[rank] for rank in range(len(by_rank))], pattern)

    def encode(self, text: Column) -> Column:
        """Encode the full text as token ids, without special tokens. Null or empty text gives an empty array.

        Ties between pairs merge leftmost first. A pre-token already in the vocabulary maps directly to its id.
        """

        @arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return map_chunks(self.encode_batch, texts, _BATCH_BYTES)

        return encode(coalesce(text, lit("")))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""

        @arrow_udf("binary")
        def decode(id_lists: pa.Array) -> pa.Array:
            return self.decode_batch(id_lists)

        return decode(ids)

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        split = regex.compile(self.pattern).findall

        def pre_tokenize(chunk: pa.Array) -> pa.Array:
            return pa.array(
                [split(text, concurrent=False) for text in chunk.to_pylist()],
                pa.list_(pa.string()),
            )

        pre_tokens = map_chunks(pre_tokenize, texts, 2**18)
        dict_encoded = pre_tokens.flatten().cast(pa.binary()).dictionary_encode()
        ids = self._encode_pre_tokens(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return lists_from_offsets(
            as_numpy(ids.offsets)[as_numpy(pre_tokens.offsets)], ids.values
        )

    def decode_batch(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens))), ids, None
        )
        tokens = lists_from_offsets(
            lengths_to_offsets(as_numpy(id_lists.value_lengths().fill_null(0))),
            self.tokens.take(valid_ids),
        )
        return pc.if_else(id_lists.is_valid(), pc.binary_join(tokens, b""), None)

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Pack the pre-tokens into one array, with a sentinel before and after each, and apply all merges."""
        vocab_ids = as_numpy(pc.index_in(pre_tokens, self.tokens).fill_null(-1))
        data, offsets = to_byte_buffer(pc.if_else(vocab_ids >= 0, b" ", pre_tokens))
        boundaries = offsets + np.arange(len(offsets))
        sentinel = len(self.tokens)
        ids = np.insert(self.byte_ids[data], offsets, sentinel)
        ids[boundaries[:-1][vocab_ids >= 0] + 1] = vocab_ids[vocab_ids >= 0]
        self._merge(ids, sentinel)
        token_positions = np.flatnonzero(ids != sentinel)
        return lists_from_offsets(
            np.searchsorted(token_positions, boundaries),
            ids[token_positions].astype(np.int32),
        )

    def _rank(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        keys = left << 32 | right
        indices = self.pairs.searchsorted(keys)
        return np.where(
            self.pairs[indices] == keys, self.pair_ranks[indices], _NO_MERGE
        )

    def _merge(self, ids: np.ndarray, sentinel: int) -> None:
        """Merge in place, lowest rank first. A pair's left slot gets the merged id and its right slot the sentinel."""
        all_positions = np.arange(len(ids), dtype=np.int32)
        prev_pos = all_positions - 1
        next_pos = all_positions + 1
        pending_ranks = self._rank(ids, np.roll(ids, -1))
        queue = RankQueue(len(self.tokens))
        queue.push(pending_ranks, all_positions)
        while queue:
            rank, queued = queue.pop()
            # An entry is stale if either of its tokens has changed since it was queued.
            valid = queued[pending_ranks[queued] == rank]
            if not len(valid):
                continue
            positions = _drop_overlapping_pairs(valid, next_pos)
            left = prev_pos[positions]
            right = next_pos[next_pos[positions]]
            left_ids = ids[left]
            adjacent = (right[:-1] == positions[1:]).nonzero()[0]
            left[adjacent + 1], left_ids[adjacent + 1] = positions[adjacent], rank
            left_ranks = self._rank(left_ids, rank)
            right_ranks = self._rank(rank, ids[right])

            # In an edited vocabulary a merge can create a lower-rank pair, so defer the merges to its right.
            inversions = (np.minimum(left_ranks, right_ranks) < rank).nonzero()[0]
            if len(inversions):
                arrays = (positions, left, right, left_ranks, right_ranks)
                positions, left, right, left_ranks, right_ranks = (
                    values[: inversions[0] + 1] for values in arrays
                )
                deferred = valid[valid > positions[-1]]
                queue.push(pending_ranks[deferred], deferred)

            removed = next_pos[positions]
            ids[positions], ids[removed], pending_ranks[removed] = (
                rank,
                sentinel,
                _NO_MERGE,
            )
            next_pos[positions], prev_pos[right] = right, positions
            pending_ranks[positions] = right_ranks
            pending_ranks[left] = left_ranks
            queue.push(
                np.concatenate([left_ranks, right_ranks]),
                np.concatenate([left, positions]),
            )


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in each run of overlapping pairs such as "aaaa"."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(
        np.where(np.insert(overlaps, 0, False), 0, indices)
    )
    return positions[(indices - run_start) % 2 == 0]
