"""Test that token counts match the tokenizer libraries and only cache misses are tokenized."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lower
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm import token_counts
from tallyhouse.llm.queries import cached_token_counts, tokenizer_path
from tallyhouse.llm.token_counts import count_tokens
from tests.builders import collect_by_key, read_rows
from tests.llm.samples import (
    with_conflicting_columns,
    documents,
    canonicalize_rows,
    make_edge_case_rows,
    generate_text,
)

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"


def encoder(name):
    if name == PIECES:
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(("name", "filter_is_full"), [(PIECES, False), (BYTES, True)])
def test_handles_edge_cases_duplicates_and_conflicting_columns(
    tmp_path, monkeypatch, name, filter_is_full
):
    if filter_is_full:
        monkeypatch.setattr(
            token_counts, "screen", lambda df, keys_df: (df, df.limit(0))
        )
    rows = make_edge_case_rows(generate_text(3, 50_000))
    encode = encoder(name)
    texts = [row["text"] or "" for row in rows]
    actual = count_tokens(
        with_conflicting_columns(documents(rows)), tokenizer_path(name), str(tmp_path)
    ).collect()
    assert canonicalize_rows(actual) == canonicalize_rows(
        (row["doc_id"], len(text.encode()), len(encode(text)))
        for row, text in zip(rows, texts)
    )
    assert len(pq.read_table(tmp_path)) == len(set(texts))


def test_encodes_only_cache_misses_and_caches_per_tokenizer(tmp_path):
    def get_token_counts(texts, name=PIECES, **options):
        counts_df = count_tokens(
            documents(texts), tokenizer_path(name), str(tmp_path), **options
        )
        return collect_by_key(counts_df, "doc_id", "n_tokens")

    assert get_token_counts(["a b"]) == {0: 2}
    # Use an impossible count as a sentinel for cache hits. Write it twice to simulate concurrent runs.
    (partition,) = tmp_path.iterdir()
    pq.write_table(
        pq.read_table(partition).set_column(1, "n_tokens", pa.array([-5])),
        partition / "marked.parquet",
    )
    shutil.copy(partition / "marked.parquet", partition / "again.parquet")
    assert get_token_counts(["a b", "a b c", "a b c"]) == {0: -5, 1: 3, 2: 3}
    assert get_token_counts(["A B"], normalise=lower) == {0: -5}
    assert len(pq.read_table(partition)) == 4
    assert get_token_counts(["a b"], BYTES) == {0: 2}


def test_empty_input_returns_no_rows(tmp_path):
    assert (
        count_tokens(documents([]), tokenizer_path(PIECES), str(tmp_path)).collect()
        == []
    )


def test_counts_match_tokenizer_on_sample_corpus(spark, small):
    encode = encoder(PIECES)
    assert collect_by_key(
        cached_token_counts(spark, small), "doc_id", "n_bytes", "n_tokens", "over_limit"
    ) == {
        row["doc_id"]: (
            len(row["text"].encode()),
            num_tokens := len(encode(row["text"])),
            num_tokens > 4096,
        )
        for row in read_rows(small, "documents")
    }
