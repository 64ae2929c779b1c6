"""Jobs that run the corpus operators on a directory of tables with production settings.

Output digests allow runs or implementations to be compared without transferring the full text.
"""

import hashlib
import os
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    arrow_udf,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from returnlens.llm.batches import as_numpy, lengths_to_offsets
from returnlens.llm.boilerplate import drop_boilerplate
from returnlens.llm.bpe import Tokenizer
from returnlens.llm.chat import DEFAULT_TEMPLATE, ChatTemplate, format_conversations
from returnlens.llm.expressions import text_or_empty
from returnlens.llm.mixing import cyclic_weights, mix
from returnlens.llm.near_duplicates import group_near_duplicates
from returnlens.llm.pii import KINDS, PiiModel
from returnlens.llm.pii_examples import generate_examples
from returnlens.llm.quality import QualityModel
from returnlens.llm.repeats import remove_repeats
from returnlens.llm.search import SearchIndex
from returnlens.llm.tables import read_corpus_table
from returnlens.llm.toxicity import ToxicityModel

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
QUERY_EVERY = 50
PASSAGE_WORDS = 51

_DIGEST_ROWS = 512


def default_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the 50,000-token byte-level BPE tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Tokenizer.load(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 1, 2 and 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mixed_df = mix(docs, cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "copies", "source"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's ``certain`` PII spans, plus a list of all its spans."""

    def serialize_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            label = concat_ws(":", span.kind, span.start, span.end)
            return struct(
                span.start,
                array_position(lit(list(KINDS)), span.kind),
                label.alias("label"),
            )

        return array_join(sort_array(transform(spans, to_sortable_entry)).label, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    annotated_df = PiiModel.fit(generate_examples(spark)).apply(
        read_corpus_table(spark, data_dir, "documents")
    )
    certain_spans = F.filter("spans", lambda span: span.certain)
    return annotated_df.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 hits in the corpus for the full text of each document whose ID is divisible by 50."""
    docs = read_corpus_table(spark, data_dir, "documents")
    queries = docs.where(col("doc_id") % QUERY_EVERY == 0).select(
        col("doc_id").alias("query_id"), "text"
    )
    return SearchIndex.build(docs).search(queries)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document counts and a digest of the remaining bytes.

    ``n_shared_words`` counts words in passages of over 50 words shared with another document, even if not removed.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = octet_length(text_or_empty()).cast("long")
    n_shared_words = aggregate(
        "shared_passages",
        lit(0).cast("long"),
        lambda n, span: n + span.end - span.start,
    )
    return remove_repeats(docs, report_words=PASSAGE_WORDS).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        n_shared_words.alias("n_shared_words"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    tokenizer = default_tokenizer(tokenizer_dir)

    def digest_rows(token_lists: pa.ListArray) -> pa.Array:
        lengths = as_numpy(token_lists.value_lengths())
        ids = as_numpy(token_lists.flatten()).astype("<u4")
        columns = [
            pa.array(lengths, pa.int64()),
            [
                hashlib.sha256(ids[start:stop]).hexdigest()
                for start, stop in pairwise(lengths_to_offsets(lengths))
            ],
            [
                hashlib.sha256(data).hexdigest()
                for data in tokenizer.decode_batch(token_lists).to_pylist()
            ],
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    # Chained directly to the encoder, this UDF runs in the same Python worker, so token IDs never enter the JVM.
    @arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute_digests(token_lists: pa.Array) -> pa.Array:
        starts = range(0, len(token_lists), _DIGEST_ROWS)
        return pa.concat_arrays(
            [digest_rows(token_lists[start : start + _DIGEST_ROWS]) for start in starts]
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", compute_digests(tokenizer.encode(col("text"))).alias("it")
    ).select("doc_id", "it.*")


def chat_read_back(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Format full conversations, then summarize the turns and loss-span text parsed from that output alone."""
    formatted = col("formatted")
    parsed_df = format_conversations(
        turns, template, turns_per_example=None
    ).withColumns(
        {
            "turns": template.parse(formatted),
            "trained": template.trained_text(formatted, col("loss_spans")),
        }
    )
    transcript = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(transcript, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
        "n_messages",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding the labels of the 20% ``held_out`` split from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = ToxicityModel.fit(docs, labels.where(~held_out))
    return model.apply(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in over 2% of the pages from the same source."""
    cleaned_df = drop_boilerplate(read_corpus_table(spark, data_dir, "documents"))
    return cleaned_df.select("doc_id", "source", "n_lines", "n_dropped_lines", "text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents (edit similarity >= 0.8) and flag the one kept from each cluster."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return group_near_duplicates(docs).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the hard limits and the quality classifier."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return (
        QualityModel.fit(docs, labels)
        .apply(docs)
        .select("doc_id", *counts, "base_failed", "kept", "quality_score")
    )
