import hashlib
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from returnlens.llm import queries
from returnlens.llm.bpe import RankQueue, Tokenizer
from returnlens.sources.tables import create_local_df
from tests.llm.corpora import corpus, edge_case_rows, generate_text, read_table_rows


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return queries.default_tokenizer()


@pytest.fixture(scope="module")
def library(tokenizer) -> tiktoken.Encoding:
    return build_reference_encoding(tokenizer)


def build_reference_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(tokenizer.tokens.to_pylist())}
    return tiktoken.Encoding(
        "twin", pat_str=tokenizer.pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.text("aeinst 'll0123.=-\n\t\x00\x1c\x85\xa0 é́中🎁", max_size=60), max_size=6
    )
)
def test_encode_batch_matches_tiktoken(tokenizer, library, texts):
    encoded = tokenizer.encode_batch(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert tokenizer.decode_batch(encoded).to_pylist() == [
        text.encode() for text in texts
    ]


@pytest.mark.parametrize("seed", range(8))
def test_merge_order_matches_tiktoken_with_shuffled_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(60)}
    )
    rng.shuffle(merged_tokens)
    tokenizer = Tokenizer.of([bytes([value]) for value in range(256)] + merged_tokens)
    texts = ["".join(rng.choices("aab", k=length)) for length in range(80)]
    assert tokenizer.encode_batch(
        pa.array(texts)
    ).to_pylist() == build_reference_encoding(tokenizer).encode_ordinary_batch(texts)


def test_rank_queue_pops_in_order_across_word_boundaries():
    queue = RankQueue(300_000)
    ranks = [299_999, 4096, 0, 63, 64, 262_144, 4095, 64]
    queue.push(np.array(ranks), np.arange(8))
    popped = [queue.pop() for _ in set(ranks)]
    assert (
        [rank for rank, _ in popped] == sorted(set(ranks))
        and popped[2][1].tolist() == [4, 7]
        and not queue
    )


def test_round_trips_edge_cases_and_very_long_pre_tokens(spark, tokenizer, library):
    extra_rows = [
        (1, "a" * 30_001, None),
        (2, generate_text(2, 10_000).replace(" ", ""), None),
        (3, "<|endoftext|>", None),
    ]
    encoded = corpus(spark, edge_case_rows() + extra_rows).withColumn(
        "ids", tokenizer.encode(col("text"))
    )
    rows = encoded.select("text", "ids", tokenizer.decode(col("ids"))).collect()
    assert len(rows) == len(edge_case_rows() + extra_rows)
    for text, ids, decoded in rows:
        assert (
            ids == library.encode_ordinary(text or "")
            and decoded == (text or "").encode()
        )
    assert corpus(spark, []).select(tokenizer.encode(col("text"))).collect() == []


def test_invalid_token_ids_decode_to_null(spark, tokenizer):
    ids_df = create_local_df(
        spark, [[None], [[0, None]], [[-1]], [[60_000]], [[]], [[0]]], "ids array<int>"
    )
    assert [
        decoded for (decoded,) in ids_df.select(tokenizer.decode(col("ids"))).collect()
    ] == [*[None] * 4, b"", b"!"]


def test_job_digests_match_tiktoken(spark, small_data, library):
    expected = []
    for row in read_table_rows(small_data, "documents"):
        ids = library.encode_ordinary(row["text"])
        digests = [
            hashlib.sha256(payload).hexdigest()
            for payload in (struct.pack(f"<{len(ids)}I", *ids), row["text"].encode())
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(queries.token_round_trip(spark, small_data).collect()) == sorted(
        expected
    )
