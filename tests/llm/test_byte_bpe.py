"""Tests for byte-level BPE: parity with tiktoken and the encode/decode round trip."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.llm.arrays import dictionary_encode_chunks
from tallyhouse.llm.byte_bpe import (
    MAX_FOLD_WORD_BYTES,
    SPLIT_PATTERN,
    decode_ids,
    encode_texts,
    read_ranks,
)
from tallyhouse.llm.queries import bpe_round_trip, tokenizer_path
from tests.builders import collect_by_key, read_rows
from tests.llm.samples import (
    with_conflicting_columns,
    documents,
    canonicalize_rows,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)

ALPHABET = "ast'l1 \n\t.é€汉\u00a0\u2003\u3000\u0085\u1680\u205f\x1c\x7f"


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))


def encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(
    max_examples=300,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.text(ALPHABET, max_size=30), min_size=1, max_size=3),
        min_size=1,
        max_size=3,
    )
)
def test_chunking_never_splits_a_word(columns):
    chunks, index_columns = dictionary_encode_chunks(
        [pa.array(texts, pa.string()) for texts in columns]
    )
    for texts, index_column in zip(columns, index_columns, strict=True):
        for text, indices in zip(texts, index_column.to_pylist(), strict=True):
            words = [
                word
                for index in indices
                for word in regex.findall(SPLIT_PATTERN, chunks[index].as_py())
            ]
            assert words == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_handles_edge_cases_duplicates_and_conflicting_columns_across_blocks(
    spark, name
):
    ranks = read_ranks(tokenizer_path(name))
    rng = random.Random(1)
    texts = ["".join(rng.choices(ALPHABET, k=80)) for _ in range(100)]
    texts += [
        char * size
        for char in "a -"
        for size in (7, MAX_FOLD_WORD_BYTES, MAX_FOLD_WORD_BYTES + 1, 5000)
    ]
    texts += ["short " + re.sub(r"\W", "", generate_text(4, 3000)) + " and more"]
    rows = make_edge_case_rows(generate_text(3, 100_000, "south")) + [
        {"doc_id": 100, "text": text} for text in texts
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        encoded = encode_texts(
            with_conflicting_columns(documents(rows)),
            ranks,
            block_bytes=2000,
            remembered_words=600,
        )
        actual = encoded.select(
            "doc_id", "ids", decode_ids(col("ids"), ranks).alias("decoded")
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    encode = encoder(ranks)
    assert canonicalize_rows(actual) == canonicalize_rows(
        (row["doc_id"], encode(row["text"] or ""), (row["text"] or "").encode())
        for row in rows
    )
    assert "Exchange hash" not in get_physical_plan(encoded)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_and_null_input(ranks, texts):
    assert [row[1:] for row in encode_texts(documents(texts), ranks).collect()] == [
        ([], b"")
    ] * len(texts)


def test_decoding_keeps_partial_characters_and_skips_unknown_ids(spark, ranks):
    ids = spark.createDataFrame(
        [([ranks[b"a"], None, -1, 10**6, ranks[b"\xc3"]],), (None,)], "ids array<int>"
    )
    assert ids.select(decode_ids(col("ids"), ranks).alias("decoded")).collect() == [
        (b"a\xc3",),
        (None,),
    ]


def test_rejects_vocabulary_with_missing_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a rank"):
        read_ranks(str(tmp_path / "ranks"))


def test_round_trip_digests_match_reference_on_sample_corpus(spark, tiny, ranks):
    encode = encoder(ranks)

    def compute_expected(text):
        ids = np.array(encode(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    actual = collect_by_key(
        bpe_round_trip(spark, tiny),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == {
        row["doc_id"]: compute_expected(row["text"])
        for row in read_rows(tiny, "documents")
    }
