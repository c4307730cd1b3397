"""Pack documents into training sequences in space-filling curve order, so that similar documents are adjacent.

Each document's tokens are feature-hashed into a vector, which is projected onto the corpus's principal components.
Documents are range-partitioned and sorted by the Hilbert key of that point, concatenated, and split every ``length``
tokens. Each range is given its global token offset, so tasks split independently and only the final sequence needs
padding.

Vectors and projection directions are integers, which makes the keys deterministic. The packing therefore does not
depend on partitioning or task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    lit,
    percentile_approx,
    rpad,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer, pre_tokenizers

from tallyhouse.llm.arrays import (
    blocks,
    byte_view,
    concatenate_entries,
    dictionary_encode_chunks,
    enumerate_runs,
    slice_by_offsets,
)
from tallyhouse.llm.frames import (
    Batches,
    map_batches,
    write_staging_table,
    sanitize_text,
)
from tallyhouse.llm.hilbert import hilbert_keys
from tallyhouse.session import get_shuffle_partitions

_VECTOR_BITS = 7
_VECTOR_SIZE = 1 << _VECTOR_BITS
_DIMENSIONS = 4
_CELL_BITS = 10
# The low bits of a position are a tiebreaker hashed from the id, so a skewed grid cell can be split across ranges.
_TIE_BITS = 63 - _DIMENSIONS * _CELL_BITS
_CHUNKS_PER_CALL = 10_000
_TOKENS_PER_VOTE = 512
_ID_LISTS = pa.list_(pa.uint32())
# A byte-level vocabulary maps bytes that are not printable Latin-1 characters to code points starting at 256.
_BYTE_TO_CODE_POINT = {
    byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])
}


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    length: int = 2048,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill sequences of ``length`` tokens.

    Each text is encoded with a ``tokenizers`` library file and terminated with ``end_id``. Each piece has its
    ``doc_id``, its ``start`` within the document's ``doc_tokens`` tokens, its ``length``, its ``ids`` as little-endian
    32-bit integers, its 0-based ``sequence_id``, its ``offset`` in that sequence, and the document's ``curve_key``.

    A null or empty text encodes to just ``end_id``, and a long text spans as many sequences as needed. Documents in the
    same grid cell are ordered by id hash. Every row is packed, even if its id is null or duplicated. Empty input gives
    empty output. Other columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    id_type = np.dtype(
        "<u2" if max(tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"
    )
    tokenize = partial(
        _tokenize,
        tokenizer=spark.sparkContext.broadcast(tokenizer),
        end_id=end_id,
        id_type=id_type,
    )
    texts = documents.select(
        col(doc_id).alias("doc_id"), sanitize_text(text).alias("text")
    )
    encoded_df = write_staging_table(
        map_batches(
            texts, tokenize, ["doc_id"], "ids binary, doc_tokens long, vector binary"
        )
    )

    ranged_df, range_starts = _assign_ranges(
        encoded_df, _fit_curve_grid(encoded_df), get_shuffle_partitions(spark)
    )
    sorted_df = ranged_df.repartitionById(
        len(range_starts), "range"
    ).sortWithinPartitions("position", "doc_id", "ids")
    return map_batches(
        sorted_df,
        partial(
            _split_into_pieces,
            range_starts=range_starts,
            length=length,
            id_type=id_type,
        ),
        ["doc_id"],
        "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, curve_key long",
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, length: int = 2048) -> DataFrame:
    """Return one row per ``sequence_id``: ``ids`` padded to ``length``, and its pieces' ``doc_ids`` and ``offsets``."""
    parts = col("parts")
    ids = aggregate(parts["ids"], lit(b""), lambda acc, piece: concat(acc, piece))
    return (
        pieces.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts"),
            F.sum("length").alias("n_tokens"),
        )
        .select(
            "sequence_id",
            rpad(ids, 4 * length, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
            "n_tokens",
            parts["doc_id"].alias("doc_ids"),
            parts["offset"].alias("offsets"),
        )
    )


def _tokenize(
    batches: Batches, tokenizer: Broadcast, end_id: int, id_type: np.dtype
) -> Batches:
    for block in blocks(batches):
        entries, indices = _encode(tokenizer.value, [batch["text"] for batch in block])
        for batch, entry_indices in zip(block, indices):
            tokens = concatenate_entries(entry_indices, entries)
            offsets = tokens.offsets.to_numpy()
            ids = np.insert(tokens.values.to_numpy(), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": slice_by_offsets(ids.astype(id_type), offsets),
                    "doc_tokens": np.diff(offsets),
                    "vector": _hashed_vectors(ids, np.diff(offsets)),
                }
            )


def _encode(
    tokenizer: Tokenizer, columns: list[pa.Array]
) -> tuple[pa.ListArray, list[pa.ListArray]]:
    """Return a dictionary of token id lists and each text's indices into it.

    Entries are distinct chunks when chunking does not change the tokenization, and whole texts otherwise.
    """
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    pre_tokenizer = tokenizer.pre_tokenizer
    splits_on_words = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    has_contextual_tokens = any(
        token.lstrip or token.rstrip or token.single_word for token in added_tokens
    )
    has_wordlike_tokens = any(
        token.content.isalpha() or " " in token.content for token in added_tokens
    )
    if (
        splits_on_words
        and tokenizer.normalizer is None
        and not has_contextual_tokens
        and not has_wordlike_tokens
    ):
        chunks, indices = dictionary_encode_chunks(
            columns, "".join(token.content for token in added_tokens).encode()
        )
        batch_starts = range(0, len(chunks), _CHUNKS_PER_CALL)
        entries = [
            _encode_chunks(tokenizer, chunks.slice(start, _CHUNKS_PER_CALL))
            for start in batch_starts
        ]
    else:
        starts = accumulate(map(len, columns), initial=0)
        indices = [
            pa.array([[start + row] for row in range(len(texts))])
            for start, texts in zip(starts, columns)
        ]
        entries = [_encode_texts(tokenizer, texts) for texts in columns]
    return pa.chunked_array(entries, _ID_LISTS).combine_chunks(), indices


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], _ID_LISTS)


def _encode_chunks(tokenizer: Tokenizer, chunks: pa.Array) -> pa.ListArray:
    """Encode chunks. Most are single words, which go directly to the model and skip the much slower pre-tokenizer."""
    needs_pretokenizer = pc.invert(pc.match_substring_regex(chunks, r"^ ?\pL+$"))
    data, offsets = byte_view(chunks.filter(pc.invert(needs_pretokenizer)))
    mapped_text = data.tobytes().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
    tokenize = tokenizer.model.tokenize
    word_tokens = [
        [token.id for token in tokenize(mapped_text[start:end])]
        for start, end in pairwise(offsets.tolist())
    ]
    combined = pa.concat_arrays(
        [
            pa.array(word_tokens, _ID_LISTS),
            _encode_texts(tokenizer, chunks.filter(needs_pretokenizer)),
        ]
    )
    return combined.take(pc.sort_indices(pc.sort_indices(needs_pretokenizer)))


def _hashed_vectors(ids: np.ndarray, doc_lengths: np.ndarray) -> pa.Array:
    """Return a unit vector per document, quantized to bytes: the square root of each hash bucket's token fraction."""
    buckets = (ids * np.uint32(0x9E3779B1)) >> (32 - _VECTOR_BITS)
    offsets = np.arange(len(doc_lengths) + 1) * _VECTOR_SIZE
    bucket_counts = np.bincount(
        np.repeat(offsets[:-1], doc_lengths) + buckets, minlength=offsets[-1]
    )
    return slice_by_offsets(
        np.rint(
            255 * np.sqrt(bucket_counts / np.repeat(doc_lengths, _VECTOR_SIZE))
        ).astype(np.uint8),
        offsets,
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return byte_view(vectors)[0].reshape(-1, _VECTOR_SIZE)


@dataclass(frozen=True)
class _CurveGrid:
    """A grid over the projected vectors, defined by its minimum ``corner`` and cell width."""

    directions: np.ndarray
    corner: np.ndarray
    cell_width: int

    def positions(self, vectors: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        cells = (_to_matrix(vectors) @ self.directions - self.corner) // self.cell_width
        keys = hilbert_keys(cells.clip(0, (1 << _CELL_BITS) - 1), _CELL_BITS)
        return pa.array(keys << _TIE_BITS | tiebreakers.to_numpy() % (1 << _TIE_BITS))


def _fit_curve_grid(encoded_df: DataFrame) -> _CurveGrid:
    """Fit the grid to the principal components of all vectors, spanning four standard deviations on each side."""
    matrix_size = _VECTOR_SIZE + 1

    def compute_gram_matrix(batches: Batches) -> Batches:
        gram = np.zeros((matrix_size, matrix_size))
        for batch in batches:
            rows = np.column_stack([np.ones(len(batch)), _to_matrix(batch["vector"])])
            gram += rows.T @ rows
        nonzero_idx = np.flatnonzero(np.tril(gram))
        yield pa.record_batch(
            {"entry": nonzero_idx, "total": gram.ravel()[nonzero_idx].astype(np.int64)}
        )

    partial_sums = map_batches(
        encoded_df.select("vector"), compute_gram_matrix, [], "entry long, total long"
    )
    totals = partial_sums.groupBy("entry").agg(F.sum("total").alias("total")).toArrow()
    moments = np.zeros((matrix_size, matrix_size))
    moments.flat[totals["entry"].to_numpy()] = totals["total"].to_numpy()
    moments /= max(moments[0, 0], 1)
    mean = moments[1:, 0]
    variances, components = np.linalg.eigh(
        moments[1:, 1:] - np.outer(mean, mean), UPLO="L"
    )

    scale = 1 << 16
    directions = np.rint(components[:, ::-1][:, :_DIMENSIONS] * scale).astype(np.int64)
    half_width = 4 * scale * np.sqrt(max(variances[-1], 1))
    return _CurveGrid(
        directions,
        np.rint(mean @ directions - half_width).astype(np.int64),
        int(2 * half_width) >> _CELL_BITS,
    )


def _assign_ranges(
    encoded_df: DataFrame, grid: _CurveGrid, num_ranges: int
) -> tuple[DataFrame, list[int]]:
    """Assign rows to contiguous position ranges of roughly equal token count, and compute each range's token offset."""
    udf_inputs = ("vector", xxhash64("doc_id"))
    positioned_df = encoded_df.withColumn(
        "position", arrow_udf(grid.positions, "long")(*udf_inputs)
    )
    probabilities = [(i + 1) / num_ranges for i in range(num_ranges)]
    # Weight documents by token count, since long documents tend to cluster on the curve.
    weighted_df = positioned_df.select(
        "position", explode(sequence(lit(1), "doc_tokens", lit(_TOKENS_PER_VOTE)))
    )
    quantiles = weighted_df.agg(
        percentile_approx("position", probabilities, 20 * num_ranges)
    ).first()[0]
    bounds = np.array((quantiles or [])[:-1], np.int64)

    # Take the same inputs as the position UDF, so Spark evaluates both in one Python worker instead of chaining two.
    @arrow_udf("int")
    def get_range_ids(vectors: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(bounds, grid.positions(vectors, tiebreakers).to_numpy()),
            pa.int32(),
        )

    ranged_df = positioned_df.withColumn("range", get_range_ids(*udf_inputs)).drop(
        "vector"
    )
    tokens_by_range = dict(
        ranged_df.groupBy("range").agg(F.sum("doc_tokens")).collect()
    )
    return ranged_df, list(
        accumulate(
            (tokens_by_range.get(i, 0) for i in range(num_ranges - 1)), initial=0
        )
    )


def _split_into_pieces(
    batches: Batches, range_starts: Sequence[int], length: int, id_type: np.dtype
) -> Batches:
    """Split one sorted range at sequence boundaries. Bounds are token offsets from the start of the corpus."""
    tokens_processed = 0
    for batch in batches:
        data, byte_offsets = byte_view(batch["ids"])
        doc_bounds = (
            range_starts[batch["range"][0].as_py()]
            + tokens_processed
            + byte_offsets // id_type.itemsize
        )
        tokens_processed += doc_bounds[-1] - doc_bounds[0]
        first_sequence = doc_bounds[:-1] // length
        last_sequence = (doc_bounds[1:] - 1) // length
        row_idx, piece_idx = enumerate_runs(last_sequence - first_sequence + 1)
        sequence_ids = first_sequence[row_idx] + piece_idx
        piece_starts = np.maximum(doc_bounds[row_idx], sequence_ids * length)
        piece_bounds = np.append(piece_starts, doc_bounds[-1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "start": piece_starts - doc_bounds[row_idx],
                "length": np.diff(piece_bounds),
                "ids": slice_by_offsets(
                    data.view(id_type).astype("<u4"), piece_bounds - doc_bounds[0]
                ),
                "doc_tokens": batch["doc_tokens"].take(row_idx),
                "sequence_id": sequence_ids,
                "offset": piece_starts % length,
                "curve_key": batch["position"].to_numpy()[row_idx] >> _TIE_BITS,
            }
        )
