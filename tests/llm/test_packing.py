"""Test that sequence packing preserves all tokens, fills sequences and groups similar documents."""

import zlib
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.hilbert import hilbert_keys
from tallyhouse.llm.packing import assemble_sequences, pack_documents
from tallyhouse.llm.queries import PACKING_TOKENIZER, packed_pieces, tokenizer_path
from tests.builders import read_rows
from tests.llm.samples import (
    SYLLABLES,
    with_conflicting_columns,
    documents,
    canonicalize_rows,
    make_edge_case_rows,
    generate_text,
)


def sort_and_check_segments(segments_df, length):
    """Return the sorted segments, asserting that they are contiguous in sequences numbered from 0."""
    segments = sorted(
        segments_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )
    position = 0
    for segment in segments:
        assert (segment.sequence_id, segment.offset) == divmod(position, length)
        assert 0 < segment.length <= length - segment.offset
        position += segment.length
    return segments


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(
    ("name", "end_id"), [(PACKING_TOKENIZER, 1), ("word_bpe_49k.json", 70_000)]
)
def test_tokens_round_trip_with_edge_cases_duplicates_and_conflicting_columns(
    name, end_id
):
    rows = make_edge_case_rows(generate_text(3, 30_000, "south"))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    segments_df = pack_documents(
        with_conflicting_columns(documents(rows)),
        tokenizer_path(name),
        end_id,
        length=64,
    )
    unpacked_docs = []
    for segment in sort_and_check_segments(segments_df, 64):
        if segment.start == 0:
            unpacked_docs.append((segment.doc_id, segment.doc_tokens, []))
        assert segment.start == len(unpacked_docs[-1][2])
        unpacked_docs[-1][2].extend(np.frombuffer(segment.ids, "<u4").tolist())
    expected = [
        [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, end_id]
        for row in rows
    ]
    assert canonicalize_rows(unpacked_docs) == canonicalize_rows(
        (row["doc_id"], len(ids), ids) for row, ids in zip(rows, expected)
    )

    sequences = (
        assemble_sequences(segments_df, pad_id=7, length=64)
        .orderBy("sequence_id")
        .collect()
    )
    token_stream = [token for *_, ids in unpacked_docs for token in ids]
    assert np.frombuffer(
        b"".join(row.ids for row in sequences), "<u4"
    ).tolist() == token_stream + [7] * (-len(token_stream) % 64)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_text(texts):
    segments_df = pack_documents(documents(texts), tokenizer_path(PACKING_TOKENIZER), 1)
    assert [
        segment.length for segment in sort_and_check_segments(segments_df, 2048)
    ] == [1] * len(texts)


def test_groups_similar_documents_regardless_of_partitioning():
    languages = list(SYLLABLES) * 100
    corpus_df = documents(
        generate_text(seed, lang=lang) for seed, lang in enumerate(languages)
    )
    packings = [
        sort_and_check_segments(
            pack_documents(df, tokenizer_path(PACKING_TOKENIZER), 1), 2048
        )
        for df in (corpus_df, corpus_df.repartition(5))
    ]
    assert packings[0] == packings[1]
    assert all(prev.curve_key <= curr.curve_key for prev, curr in pairwise(packings[0]))
    assert (
        sum(
            languages[prev.doc_id] != languages[curr.doc_id]
            for prev, curr in pairwise(packings[0])
        )
        < 20
    )


def test_segment_checksums_match_on_sample_corpus(spark, tiny):
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    corpus = read_rows(tiny, "documents")
    tokens_by_doc = {
        row["doc_id"]: np.array([*tokenizer.encode(row["text"]).ids, 1], "<u4")
        for row in corpus
    }
    packed_counts = defaultdict(int)
    for segment in sort_and_check_segments(packed_pieces(spark, tiny), 2048):
        assert segment.start == packed_counts[segment.doc_id]
        assert segment.ids_crc32 == zlib.crc32(
            tokens_by_doc[segment.doc_id][
                segment.start : segment.start + segment.length
            ]
        )
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
