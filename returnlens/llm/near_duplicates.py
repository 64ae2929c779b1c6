"""Near-duplicate detection with Order MinHash (Marçais et al., 2019), verified by banded alignment.

Shingles are labelled with their occurrence number, so repeats count. Each sketch takes the few smallest
shingles under one permutation and keeps them in text order. Texts that share a sketch are therefore
similar in both content and order, as are texts within a small edit distance.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from returnlens.functions.draws import DEFAULT_SEED
from returnlens.functions.vectors import to_matrix
from returnlens.llm.alignment import within_edit_distance
from returnlens.llm.batches import (
    GOLDEN_RATIO_64,
    lists_from_offsets,
    as_numpy,
    mix64,
    window_hashes,
)
from returnlens.llm.components import connected_components, contract_edges, relabel
from returnlens.llm.expressions import text_or_empty
from returnlens.llm.tables import (
    Store,
    broadcast_if_small,
    checkpoint,
    lookup_join,
    numbered,
    salted_join,
    scratch,
    unique_column_name,
)
from returnlens.session import get_shuffle_partitions

# Approximate words per side of a comparison tile. Each text also counts a fixed overhead for its sketches.
TILE_WORDS = 2**19

_WORDS_PER_TEXT = 200
_SIGNATURE_WORDS = 32
_HASHES_AT_ONCE = 2**18


@dataclass(frozen=True)
class OrderMinHash:
    """Computes ``n_sketches`` sketches, each from the ``sample_size`` smallest shingles of ``shingle_words`` words.

    With the defaults, texts whose shingles have Jaccard similarity J and appear in the same order share no
    sketch with probability about (1 - J**2)**48: under 1e-21 at 0.8, 1e-6 at 0.5, and 1% at 0.3.
    """

    shingle_words: int = 5
    sample_size: int = 2
    n_sketches: int = 48
    seed: int = DEFAULT_SEED

    @cached_property
    def _salts(self) -> np.ndarray:
        return np.random.default_rng(self.seed).integers(
            2**64, size=self.n_sketches, dtype=np.uint64
        ) | np.uint64(1)

    def sketches(self, words: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per sketch. A text shorter than a shingle is treated as a single shingle."""
        shingles = _hash_occurrences(
            window_hashes(words, min(self.shingle_words, len(words)))
        )
        shingles32 = shingles.astype(np.uint32)
        multipliers = self._salts.astype(np.uint32)[:, None]
        batch_size = max(1, _HASHES_AT_ONCE // len(shingles))
        positions = np.empty((self.sample_size, self.n_sketches), int)
        for start in range(0, self.n_sketches, batch_size):
            permuted = multipliers[start : start + batch_size] * shingles32
            for sampled in positions[:, start : start + batch_size]:
                sampled[:] = permuted.argmin(axis=1)
                permuted[np.arange(len(permuted)), sampled] = 2**32 - 1
        positions.sort(axis=0)
        keys = self._salts
        for sampled_shingles in shingles[positions]:
            keys = (keys ^ sampled_shingles) * GOLDEN_RATIO_64
        return keys.view(np.int64)


DEFAULT_SKETCHER = OrderMinHash()


def group_near_duplicates(
    docs: DataFrame,
    min_similarity: float = 0.8,
    sketcher: OrderMinHash = DEFAULT_SKETCHER,
) -> DataFrame:
    """Add ``class_id`` (the class's minimum ``doc_id``), ``class_size``, and ``kept`` (true for one row per class).

    Two texts are linked if they share a sketch and the edit similarity of their lower-cased words,
    1 - edit distance / max length, is at least ``min_similarity``. A class is a connected component of these
    links. Bucket sizes are not capped: texts that share a sketch end up in one class or are verified as dissimilar.

    Exact duplicates are collapsed first. Buckets with the same leader (minimum node id) form a candidate cluster.
    Each text is aligned with its most likely leaders, which links large groups of duplicates in linear time.
    Only texts outside a cluster's largest group are compared with its other texts, in bounded-size tiles
    that emit spanning edges rather than all pairs. That step is quadratic when many similar texts remain unlinked.

    All input rows are returned, and texts are compared in full. Null, empty and blank texts form one class.
    The row with the smallest id is kept (nulls last), and only once if it has duplicate rows.
    """
    numbered_docs = numbered(docs)
    texts = numbered_docs.select(
        col("number").alias("node"),
        col("row.doc_id"),
        text_or_empty("row.text").alias("text"),
    )
    with scratch(docs.sparkSession, "near-duplicates") as store:
        sketched = store(
            texts.select("node", "doc_id", _sketch(sketcher).alias("it")).select(
                "node", "doc_id", "it.*"
            )
        )
        dedup_aggs = (
            F.min("node").alias("node"),
            F.min("n_words").alias("n_words"),
            F.first("keys").alias("keys"),
        )
        deduped = store(sketched.groupBy("digest").agg(*dedup_aggs))
        clusters = _build_candidate_clusters(deduped, store)
        candidates = texts.join(
            broadcast_if_small(store(clusters.select("node").distinct())), "node"
        )
        profiles = store(
            candidates.select("node", _text_profile(sketcher).alias("it")).select(
                "node", "it.*"
            )
        )

        leader_components = connected_components(
            store(_link_to_leaders(clusters, profiles, min_similarity, store)), store
        )
        members = store(
            relabel(
                clusters.withColumn("group", col("node")), "group", leader_components
            )
        )
        edges = _link_remaining_groups(members, profiles, min_similarity, store)
        final_components = connected_components(
            store(contract_edges(edges, leader_components)), store
        )

        exact_groups = sketched.drop("keys").join(
            deduped.select("digest", col("node").alias("group")), "digest"
        )
        grouped = store(
            relabel(
                relabel(exact_groups.drop("digest"), "group", leader_components),
                "group",
                final_components,
            )
        )
        assignments = checkpoint(
            _assign_duplicate_classes(grouped, store), "near-duplicate-classes"
        )

    assignment_col = unique_column_name(docs, "verdict")
    singleton_defaults = {
        "class_id": col("doc_id"),
        "class_size": lit(1),
        "kept": lit(True),
    }
    return (
        numbered_docs.join(broadcast_if_small(assignments), "number", "left")
        .select("row.*", col("verdict").alias(assignment_col))
        .withColumns(
            {
                name: coalesce(col(assignment_col)[name], value)
                for name, value in singleton_defaults.items()
            }
        )
        .drop(assignment_col)
    )


def word_hashes(text: str) -> np.ndarray:
    """Return a 32-bit hash of each lower-cased word, the representation used for sketching and alignment."""
    words = text.lower().encode().split()
    return np.fromiter(map(crc32, words), np.uint32, len(words))


def _build_candidate_clusters(deduped: DataFrame, store: Store) -> DataFrame:
    """For each text and ``leader``, collect the indices (``places``) of its sketches in that leader's shared buckets."""
    entries = deduped.select(
        "node", "n_words", posexplode("keys").alias("place", "key")
    )
    buckets = entries.groupBy("key").agg(
        F.min("node").alias("leader"), count("*").alias("texts")
    )
    members = entries.join(
        broadcast_if_small(store(buckets.where(col("texts") > 1).drop("texts"))), "key"
    )
    return store(
        members.groupBy("leader", "node", "n_words").agg(
            collect_list("place").alias("places")
        )
    )


def _max_edits(max_length: np.ndarray, min_similarity: float) -> np.ndarray:
    return ((1 - min_similarity) * max_length + 1e-6).astype(int)


def _link_to_leaders(
    clusters: DataFrame, profiles: DataFrame, min_similarity: float, store: Store
) -> DataFrame:
    """Compare each text with its most frequent leader and its lowest-id leader, and return the matches as edges.

    The join replicates a leader's words to all its candidates. Spark sees only their ids and would not split
    the skewed partition, so leaders with many candidates are salted.
    """

    def is_similar(first: pa.BinaryScalar, second: pa.BinaryScalar) -> bool:
        a = np.frombuffer(first.as_buffer(), np.uint32)
        b = np.frombuffer(second.as_buffer(), np.uint32)
        return bool(
            within_edit_distance(
                a, [b], _max_edits(np.array([max(len(a), len(b))]), min_similarity)
            )[0]
        )

    @arrow_udf("boolean")
    def is_similar_udf(first_batch: pa.Array, second_batch: pa.Array) -> pa.Array:
        return pa.array(map(is_similar, first_batch, second_batch), pa.bool_())

    leaders = array(
        min_by("leader", struct(-size("places"), "leader")), F.min("leader")
    )
    node_leaders = (
        clusters.where(col("node") != col("leader"))
        .groupBy("node")
        .agg(leaders.alias("leaders"))
    )
    pairs = store(
        node_leaders.select(
            explode(array_distinct("leaders")).alias("a"), col("node").alias("b")
        )
    )
    return (
        salted_join(
            pairs,
            profiles.select("node", "words").toDF("a", "first"),
            "a",
            spread_by="b",
        )
        .join(profiles.select("node", "words").toDF("b", "second").hint("merge"), "b")
        .where(is_similar_udf.asNondeterministic()("first", "second"))
        .select("a", "b")
    )


def _link_remaining_groups(
    members: DataFrame, profiles: DataFrame, min_similarity: float, store: Store
) -> DataFrame:
    """Find edges between the groups of each candidate cluster using a grid of tiles.

    Grid rows hold the outliers (texts outside the largest group), and grid columns hold all the cluster's texts.
    """
    sizes = members.groupBy("leader", "group").agg(
        F.sum(col("n_words") + _WORDS_PER_TEXT).alias("size")
    )
    totals = sizes.groupBy("leader").agg(
        F.sum("size").alias("size"), F.max(struct("size", "group")).alias("main")
    )
    outlier_size = col("size") - col("main.size")
    grids = store(
        totals.where(outlier_size > 0).withColumns(
            {
                "rows": ceil(outlier_size / TILE_WORDS),
                "columns": ceil(col("size") / TILE_WORDS),
            }
        )
    )
    tiled_words = (
        grids.agg(
            F.sum(col("size") * col("rows") + outlier_size * col("columns"))
        ).first()[0]
        or 1
    )

    is_outlier = col("group") != col("main.group")
    node_hash = xxhash64("node")
    node_row = pmod(node_hash, "rows")
    node_column = pmod(node_hash, "columns")
    target_tiles = transform(
        sequence(lit(0), col("rows") - 1), lambda row: array(row, node_column)
    )
    probe_tiles = transform(
        sequence(lit(0), col("columns") - 1), lambda column: array(node_row, column)
    )
    entries = (
        members.join(grids, "leader")
        .withColumn(
            "at",
            explode(
                when(is_outlier, array_union(target_tiles, probe_tiles)).otherwise(
                    target_tiles
                )
            ),
        )
        .select(
            xxhash64("leader", "at").alias("tile"),
            *("node", "group", "n_words", "places"),
            is_outlier.alias("is_stray"),
            (is_outlier & (col("at")[0] == node_row)).alias("is_probe"),
            (col("at")[1] == node_column).alias("is_target"),
        )
        .join(profiles.hint("merge"), "node")
        .withColumn("bundle", pmod("tile", math.ceil(tiled_words / TILE_WORDS)))
    )
    # Alignment is CPU-heavy relative to its input size, so Spark must not coalesce small partitions.
    bundles = entries.repartition(
        get_shuffle_partitions(members.sparkSession), "bundle"
    ).groupBy("bundle")
    return bundles.applyInArrow(
        lambda bundle: _link_bundle(bundle, min_similarity), "a long, b long"
    )


def _link_bundle(bundle: pa.Table, min_similarity: float) -> pa.Table:
    bundle = bundle.sort_by([("tile", "ascending"), ("node", "ascending")])
    arrays = {
        name: as_numpy(bundle[name])
        for name in bundle.drop(["keys", "signature"]).column_names
    }
    arrays |= {
        name: to_matrix(bundle[name]).view(np.uint64) for name in ("keys", "signature")
    }
    starts = np.unique(arrays["tile"], return_index=True)[1].tolist()
    tiles = (
        {name: arr[start:stop] for name, arr in arrays.items()}
        for start, stop in pairwise([*starts, len(bundle)])
    )
    edges = np.array(
        [edge for tile in tiles for edge in _link_tile(tile, min_similarity)], np.int64
    ).reshape(-1, 2)
    return pa.table({"a": edges[:, 0], "b": edges[:, 1]})


def _link_tile(
    tile: dict[str, np.ndarray], min_similarity: float
) -> Iterator[tuple[int, int]]:
    """Yield enough edges to connect all similar probe-target pairs. Merged groups are not compared again."""
    node = tile["node"]
    group = tile["group"].copy()
    n_words = tile["n_words"]
    keys = tile["keys"]
    for probe in np.flatnonzero(tile["is_probe"]):
        length_diff = abs(n_words - n_words[probe])
        max_edits = _max_edits(np.maximum(n_words, n_words[probe]), min_similarity)
        is_eligible = tile["is_target"] & (~tile["is_stray"] | (node > node[probe]))
        targets = np.flatnonzero(
            is_eligible & (group != group[probe]) & (length_diff <= max_edits)
        )
        # A substitution flips at most two signature bits; an insertion or deletion flips at most one and changes the length.
        hamming_dist = np.bitwise_count(
            tile["signature"][targets] ^ tile["signature"][probe]
        ).sum(axis=1, dtype=int)
        targets = targets[hamming_dist + length_diff[targets] <= 2 * max_edits[targets]]
        # Align each pair only in the candidate cluster of its first shared sketch.
        shared = keys[targets] == keys[probe]
        targets = targets[
            shared.any(axis=1)
            & (shared.argmax(axis=1)[:, None] == tile["places"][probe]).any(axis=1)
        ]
        if not len(targets):
            continue

        # Compare one representative per group first, since a match lets us skip the rest of that group.
        representatives = np.unique(group[targets], return_index=True)[1]
        for batch in (targets[representatives], np.delete(targets, representatives)):
            unlinked = batch[group[batch] != group[probe]]
            probe_words, *target_words = (
                np.frombuffer(tile["words"][i], np.uint32) for i in (probe, *unlinked)
            )
            for target in unlinked[
                within_edit_distance(probe_words, target_words, max_edits[unlinked])
            ]:
                if group[target] != group[probe]:
                    group[group == group[target]] = group[probe]
                    yield node[probe], node[target]


def _assign_duplicate_classes(grouped: DataFrame, store: Store) -> DataFrame:
    """Return the row ``number`` and class assignment (``verdict``) of every row in a non-singleton class."""
    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "node")
    classes = grouped.groupBy("group").agg(
        F.min(sort_key).alias("head"), count("*").alias("class_size")
    )
    canonical = col("head")
    assignment = struct(
        canonical.doc_id.alias("class_id"),
        "class_size",
        (canonical.node == col("node")).alias("kept"),
    )
    duplicates = lookup_join(
        grouped, store(classes.where(col("class_size") > 1)), "group", spread_by="node"
    )
    return duplicates.select(col("node").alias("number"), assignment.alias("verdict"))


def _sketch(sketcher: OrderMinHash) -> Column:
    def summarize(text: pa.StringScalar) -> tuple[bytes, int, np.ndarray]:
        words = word_hashes(text.as_py())
        return (
            xxhash.xxh3_128_digest(words.tobytes()),
            len(words),
            sketcher.sketches(words),
        )

    @arrow_udf("digest binary, n_words long, keys array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        digests, n_words, keys = map(list, zip(*map(summarize, texts)))
        return pa.StructArray.from_arrays(
            [digests, n_words, _stack_as_lists(keys)], ["digest", "n_words", "keys"]
        )

    return sketch("text")


def _text_profile(sketcher: OrderMinHash) -> Column:
    """Compute a text's packed ``words``, sketch ``keys``, and a ``signature`` with a bit set per word occurrence."""

    def compute_signature(words: np.ndarray) -> np.ndarray:
        bits = np.zeros(64 * _SIGNATURE_WORDS, bool)
        bits[_hash_occurrences(words.astype(np.uint64)) % np.uint64(len(bits))] = True
        return np.packbits(bits).view(np.int64)

    @arrow_udf("words binary, keys array<long>, signature array<long>")
    def profile(texts: pa.Array) -> pa.Array:
        sequences = [word_hashes(text.as_py()) for text in texts]
        summaries = [
            _stack_as_lists(list(map(summarize, sequences)))
            for summarize in (sketcher.sketches, compute_signature)
        ]
        packed = [words.tobytes() for words in sequences]
        return pa.StructArray.from_arrays(
            [packed, *summaries], ["words", "keys", "signature"]
        )

    return profile("text")


def _hash_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Rehash each value with its occurrence index (the number of equal values before it)."""
    sorted_hashes = np.sort(hashes)
    if (sorted_hashes[1:] == sorted_hashes[:-1]).any():
        occurrence = np.empty_like(hashes)
        occurrence[hashes.argsort(kind="stable")] = np.arange(
            len(hashes)
        ) - sorted_hashes.searchsorted(sorted_hashes)
        hashes = hashes + occurrence * GOLDEN_RATIO_64
    return mix64(hashes)


def _stack_as_lists(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    return lists_from_offsets(
        np.arange(len(arrays) + 1) * len(arrays[0]), np.concatenate(arrays)
    )
