"""Helpers for processing Arrow text batches as NumPy arrays in size-bounded chunks."""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 * 2**20

# Characters stripped from both ends of a word when normalizing it to a term.
PUNCTUATION = string.punctuation + "¡«»¿–—‘’‚“”„…"

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 bit mixer in which every output bit depends on all input bits."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    values *= GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(29))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of ``width`` integers."""
    mixed = mix64(values.astype(np.uint64) + GOLDEN_RATIO_64)
    hashes = np.zeros(max(0, len(values) - width + 1), np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += mixed[offset : offset + len(hashes)]
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between consecutive offsets. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def as_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets of a string array, which must not contain nulls."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def lists_from_offsets(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def map_chunks(
    func: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    target_bytes: int = CHUNK_BYTES,
) -> pa.Array:
    """Apply ``func`` to ``texts`` in chunks of roughly ``target_bytes``. Individual texts are never split."""
    chunk_ids = (
        np.cumsum(as_numpy(pc.binary_length(texts)), dtype=np.int64) // target_bytes
    )
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return pa.concat_arrays(
        [func(texts[start:stop]) for start, stop in pairwise(bounds)]
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by ``text`` size, flushing each batch as soon as it reaches ``target_bytes``."""
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        while batch.num_rows:
            # Add a fixed per-row overhead so the row count stays bounded even when texts are empty.
            cumulative_bytes = np.cumsum(
                as_numpy(pc.binary_length(batch["text"])) + 64, dtype=np.int64
            )
            n_rows = min(
                batch.num_rows,
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1,
            )
            buffer.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.concat_batches(buffer)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded texts: text ``i`` is ``ids[offsets[i]:offsets[i + 1]]``, as indices into ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> "Tokens":
        """Dictionary-encode one token list per text, dropping empty and whitespace-only tokens."""
        encoded = token_lists.flatten().dictionary_encode()
        ids = as_numpy(encoded.indices)
        is_blank = (
            as_numpy(pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)))
            == 0
        )[ids]
        offsets = lengths_to_offsets(as_numpy(token_lists.value_lengths()))
        return cls(
            encoded.dictionary,
            ids[~is_blank],
            offsets - np.searchsorted(np.flatnonzero(is_blank), offsets),
        )

    @classmethod
    def words(cls, texts: pa.Array) -> "Tokens":
        """Tokenize texts by splitting on ASCII whitespace."""
        return cls.of(pc.ascii_split_whitespace(texts))

    @classmethod
    def terms(cls, texts: pa.Array) -> "Tokens":
        """Tokenize into lowercase words and strip surrounding punctuation. Punctuation-only words are kept."""
        words = cls.words(texts)
        trimmed = pc.utf8_trim(words.vocabulary, PUNCTUATION)
        return words.renamed(
            pc.utf8_lower(pc.if_else(pc.equal(trimmed, ""), words.vocabulary, trimmed))
        )

    def renamed(self, replacements: pa.Array) -> "Tokens":
        """Map each vocabulary entry to its replacement string, merging entries that become equal."""
        encoded = replacements.dictionary_encode()
        return Tokens(
            encoded.dictionary, as_numpy(encoded.indices)[self.ids], self.offsets
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each token."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def total(self, vocab_weights: np.ndarray) -> np.ndarray:
        """Sum token weights per text, given an integer weight for each vocabulary entry."""
        return segment_sums(vocab_weights[self.ids], self.offsets)

    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted, distinct (token id, text index) pairs and their term frequencies."""
        pairs, counts = np.unique(
            self.ids.astype(np.int64) << 32 | self.owners, return_counts=True
        )
        return (
            (pairs >> 32).astype(np.int32),
            pairs.astype(np.int32),
            counts.astype(np.int32),
        )
