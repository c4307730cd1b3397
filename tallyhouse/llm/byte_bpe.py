"""Byte-level BPE with merging and decoding implemented as Spark higher-order functions over a literal vocabulary.

Encoding runs in a single pass with no shuffle. Each task pre-tokenizes a block of texts and emits its uncached words,
followed by each text as a list of word indices. Spark folds the ranked merges over each word's bytes, and the task then
concatenates the token ids for each text. A frequent word is therefore merged once per task and never becomes a hot key.
"""

import base64
import heapq
import json
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_insert,
    array_join,
    array_min,
    array_position,
    array_prepend,
    array_remove,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    shiftleft,
    shiftright,
    transform,
    when,
)

from tallyhouse.llm.arrays import (
    blocks,
    byte_view,
    concatenate_entries,
    dictionary_encode_chunks,
    slice_by_offsets,
)
from tallyhouse.llm.frames import (
    Batches,
    carried,
    let,
    map_batches,
    sanitize_text,
    unpack_carried_columns,
)

# Pre-tokenization pattern. Each match is a word that byte-level BPE encodes independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The fold is quadratic in word length, so longer words are merged using a priority queue.
MAX_FOLD_WORD_BYTES = 128
_WORDS_PER_ROW = 5_000
# Larger tasks have a higher word cache hit rate.
_SPLITS_PER_TASK = 8

# The fold bit-packs each symbol of a word into one long. From high to low bits: the rank of merging it with the next
# symbol, its start offset and its token id. The minimum value is thus the best merge, with ties going to the leftmost.
_FIELD_BITS = 20
_NO_MERGE = (1 << _FIELD_BITS) - 1

Ranks = Mapping[bytes, int]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file with one Base64 token and its rank per line. All 256 byte values must have a rank."""
    lines = Path(path).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= _NO_MERGE
    ):
        raise ValueError(
            f"{path} lacks a rank for some byte, or has over a million ranks."
        )
    return ranks


def encode_texts(
    documents: DataFrame,
    ranks: Ranks,
    text_col: str = "text",
    carry: Sequence[str] = ("doc_id",),
    block_bytes: int = 8 << 20,
    remembered_words: int = 1_500_000,
) -> DataFrame:
    """Tokenize each document into ``ids`` and ``id_bytes``, the same ids packed as little-endian 32-bit integers.

    Each match of ``SPLIT_PATTERN`` is encoded independently, with no special tokens. Each task buffers about
    ``block_bytes`` of text at a time and resets its word cache once it exceeds ``remembered_words`` entries.

    Null or empty text yields no ids, and long texts and words are never truncated. Merges of equal rank are applied
    leftmost first. The output has one row per input row, including duplicates, so empty input produces empty output.
    """
    broadcast_ranks = documents.sparkSession.sparkContext.broadcast(ranks)
    # Word rows have no passthrough values. An empty array can represent that even if the struct's fields are non-nullable.
    texts = documents.select(
        array(carried(carry)).alias("carried"), sanitize_text(text_col).alias("text")
    )
    pretokenize = partial(
        _pretokenize_batches,
        ranks=broadcast_ranks,
        block_bytes=block_bytes,
        remembered_words=remembered_words,
    )
    added_schema = "first_word long, words array<struct<bytes: array<int>, ids: array<int>>>, word_numbers array<int>"
    pretokenized = map_batches(
        _coalesce_partitions(texts), pretokenize, ["carried"], added_schema
    )
    word_ids = let(
        _build_merge_table(ranks),
        lambda table: transform(
            "words",
            lambda word: coalesce(
                word["ids"], _fold_merges(word["bytes"], table, ranks)
            ),
        ),
    )
    merged = pretokenized.select(
        "carried", "first_word", word_ids.alias("word_ids"), "word_numbers"
    )
    encoded = map_batches(
        merged, _assemble_token_ids, ["carried"], "ids array<int>, id_bytes binary"
    )
    return unpack_carried_columns(
        encoded.withColumn("carried", col("carried")[0]), "ids", "id_bytes"
    )


def decode_ids(ids: Column, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes. Null and unknown ids are skipped, and a null array returns null."""
    tokens = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = base64.b64encode(token).decode()
    # array_join only accepts string arrays. The casts preserve the raw bytes, even if they are not valid UTF-8.
    vocab = from_json(lit(json.dumps(tokens)), "array<binary>").cast("array<string>")
    return array_join(transform(ids, lambda token_id: get(vocab, token_id)), "").cast(
        "binary"
    )


def _coalesce_partitions(df: DataFrame) -> DataFrame:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(parallelism, df.rdd.getNumPartitions() // _SPLITS_PER_TASK))


def _bucket_count(ranks: Ranks) -> int:
    return len(ranks) // 2 | 1


def _build_merge_table(ranks: Ranks) -> Column:
    """Map each mergeable token pair to its rank, bucketed into small maps because Spark map lookups are linear scans."""
    buckets = [{} for _ in range(_bucket_count(ranks))]
    for token, rank in ranks.items():
        for split_pos in range(1, len(token)):
            if token[:split_pos] in ranks and token[split_pos:] in ranks:
                pair = (
                    ranks[token[:split_pos]] << _FIELD_BITS | ranks[token[split_pos:]]
                )
                buckets[pair % len(buckets)][pair] = rank
    bucket_maps = from_json(
        lit(json.dumps(buckets, separators=(",", ":"))), "array<map<string, long>>"
    )
    return bucket_maps.cast("array<map<long, long>>")


def _fold_merges(word: Column, merge_table: Column, ranks: Ranks) -> Column:
    """Encode a byte array as token ids by repeatedly merging the best-ranked pair until no merges remain."""
    field_mask = lit(_NO_MERGE).cast("long")
    num_buckets = _bucket_count(ranks)
    byte_ids = expr(
        f"array({', '.join(f'{ranks[bytes([byte])]}L' for byte in range(256))})"
    )

    def get_id(symbol: Column) -> Column:
        return symbol.bitwiseAND(field_mask)

    def get_offset_bits(symbol: Column) -> Column:
        return symbol.bitwiseAND(shiftleft(field_mask, _FIELD_BITS))

    def make_symbol(token_id: Column, next_id: Column, offset_bits: Column) -> Column:
        def pack_fields(pair: Column) -> Column:
            rank_bits = shiftleft(
                coalesce(merge_table[pair % num_buckets][pair], field_mask),
                2 * _FIELD_BITS,
            )
            return rank_bits.bitwiseOR(offset_bits).bitwiseOR(
                shiftright(pair, _FIELD_BITS)
            )

        return let(
            shiftleft(token_id, _FIELD_BITS).bitwiseOR(coalesce(next_id, field_mask)),
            pack_fields,
        )

    def byte_to_symbol(byte: Column, offset: Column) -> Column:
        return make_symbol(
            byte_ids[byte],
            get(byte_ids, get(word, offset + 1)),
            shiftleft(offset, _FIELD_BITS),
        )

    def merge_pair(symbols: Column, best: Column, pos: Column) -> Column:
        """Merge two adjacent symbols and recompute the preceding symbol's merge rank. ``pos`` is 1-based."""
        previous = symbols[pos - 2]
        merged_id = shiftright(best, 2 * _FIELD_BITS)
        remaining = array_remove(
            array_remove(array_remove(symbols, previous), best), symbols[pos]
        )
        merged = array_insert(
            remaining,
            pos - 1,
            make_symbol(
                merged_id, get_id(get(symbols, pos + 1)), get_offset_bits(best)
            ),
        )
        return array_insert(
            merged,
            pos - 1,
            make_symbol(get_id(previous), merged_id, get_offset_bits(previous)),
        )

    def merge_best_pair(symbols: Column, _: Column) -> Column:
        def merge_if_ranked(best: Column) -> Column:
            merged = let(
                array_position(symbols, best).cast("int"),
                lambda pos: merge_pair(symbols, best, pos),
            )
            return when(best < _NO_MERGE << 2 * _FIELD_BITS, merged).otherwise(symbols)

        return let(array_min(symbols), merge_if_ranked)

    # Prepend a sentinel that never merges, so every real symbol has a predecessor.
    initial_symbols = array_prepend(
        transform(word, byte_to_symbol), _NO_MERGE << 2 * _FIELD_BITS | _NO_MERGE
    )
    ids = transform(
        aggregate(word, initial_symbols, merge_best_pair),
        lambda symbol: get_id(symbol).cast("int"),
    )
    return array_remove(ids, _NO_MERGE)


def _encode_word_without_fold(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word by vocabulary lookup, or apply the fold's merges in O(n log n). Symbols are keyed by start offset."""
    if word in ranks:
        return [ranks[word]]
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap = []

    def push_candidate(boundary: int) -> None:
        if (
            0 < boundary < len(word)
            and (pair := word[start_by_end[boundary] : end_by_start[boundary]]) in ranks
        ):
            heapq.heappush(
                heap,
                (ranks[pair], start_by_end[boundary], boundary, end_by_start[boundary]),
            )

    for boundary in range(len(word)):
        push_candidate(boundary)
    while heap:
        _, start, boundary, end = heapq.heappop(heap)
        if end_by_start.get(start) == boundary and end_by_start[boundary] == end:
            del end_by_start[boundary], start_by_end[boundary]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]


def _pretokenize_batches(
    batches: Batches, ranks: Broadcast, block_bytes: int, remembered_words: int
) -> Batches:
    """For each block, yield rows of uncached words, indexed from ``first_word``, followed by one row per text."""
    column_names = ["carried", "first_word", "words", "word_numbers"]
    cached_words = pa.array([], pa.binary())
    vocab = pa.array(ranks.value.keys(), pa.binary())
    for block in blocks(batches, block_bytes):
        chunks, chunk_indices = dictionary_encode_chunks(
            [batch["text"] for batch in block]
        )
        num_cached = len(cached_words) if len(cached_words) <= remembered_words else 0
        cached_words, word_indices = _index_words(chunks, cached_words[:num_cached])
        new_words = cached_words[num_cached:]
        skips_fold = pc.or_(
            pc.is_in(new_words, vocab),
            pc.greater(pc.binary_length(new_words), MAX_FOLD_WORD_BYTES),
        )
        for start in range(0, len(new_words) + 1, _WORDS_PER_ROW):
            row = _build_word_row(
                new_words.slice(start, _WORDS_PER_ROW),
                skips_fold.slice(start, _WORDS_PER_ROW),
                ranks.value,
            )
            empty_carried = pa.array([[]], block[0]["carried"].type)
            yield pa.record_batch(
                [
                    empty_carried,
                    pa.array([num_cached + start]),
                    row,
                    pa.nulls(1, word_indices.type),
                ],
                column_names,
            )
        for batch, indices in zip(block, chunk_indices):
            null_columns = [
                pa.nulls(len(batch), data_type) for data_type in (pa.int64(), row.type)
            ]
            yield pa.record_batch(
                [
                    batch["carried"],
                    *null_columns,
                    concatenate_entries(indices, word_indices),
                ],
                column_names,
            )
        pa.default_memory_pool().release_unused()


def _index_words(
    chunks: pa.Array, cached_words: pa.Array
) -> tuple[pa.Array, pa.ListArray]:
    """Return the word cache with the chunks' new words appended, and each chunk's word indices into it."""
    find_words = regex.compile(SPLIT_PATTERN).findall
    word_list_type = pa.list_(pa.string())
    word_batches = [
        pa.array(
            map(
                find_words,
                chunks.slice(start, _WORDS_PER_ROW).to_numpy(zero_copy_only=False),
            ),
            word_list_type,
        )
        for start in range(0, len(chunks), _WORDS_PER_ROW)
    ]
    words = pa.chunked_array(word_batches, word_list_type).combine_chunks()
    encoded = words.values.cast(pa.binary()).dictionary_encode()
    # Probe this block's small dictionary with the cached words to avoid building a hash table over the larger cache.
    positions = pc.index_in(cached_words, encoded.dictionary)
    cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
    cache_indices[positions.drop_null().to_numpy()] = np.flatnonzero(
        positions.is_valid()
    )
    cache_misses = np.flatnonzero(cache_indices < 0)
    cache_indices[cache_misses] = len(cached_words) + np.arange(len(cache_misses))
    cached_words = pa.concat_arrays(
        [cached_words, encoded.dictionary.take(cache_misses)]
    )
    return cached_words, pa.ListArray.from_arrays(
        words.offsets, cache_indices[encoded.indices.to_numpy()]
    )


def _build_word_row(
    words: pa.Array, skips_fold: pa.Array, ranks: Ranks
) -> pa.ListArray:
    """Build a single-row list of word structs with ``bytes`` and, for words that skip the fold, precomputed ``ids``."""
    data, offsets = byte_view(words)
    ids = [None] * len(words)
    for index, word in zip(
        pc.indices_nonzero(skips_fold).to_pylist(), words.filter(skips_fold).to_pylist()
    ):
        ids[index] = _encode_word_without_fold(word, ranks)
    fields = [
        pa.ListArray.from_arrays(offsets, data.astype(np.int32)),
        pa.array(ids, pa.list_(pa.int32())),
    ]
    return pa.ListArray.from_arrays(
        [0, len(words)], pa.StructArray.from_arrays(fields, ["bytes", "ids"])
    )


def _assemble_token_ids(batches: Batches) -> Batches:
    """Concatenate the token ids of each text's words. Relies on tasks preserving ``_pretokenize_batches`` row order."""
    cached_ids = []
    for batch in batches:
        is_word_row = batch["first_word"].is_valid().to_numpy(zero_copy_only=False)
        run_boundaries = [0, *(np.flatnonzero(np.diff(is_word_row)) + 1), len(batch)]
        for start, end in pairwise(run_boundaries):
            run = batch.slice(start, end - start)
            if is_word_row[start]:
                cached_ids = [
                    *(cached_ids if run["first_word"][0].as_py() else []),
                    run["word_ids"].flatten(),
                ]
                continue
            cached_ids = (
                [pa.concat_arrays(cached_ids)] if len(cached_ids) > 1 else cached_ids
            )
            ids = concatenate_entries(run["word_numbers"], cached_ids[0])
            id_bytes = slice_by_offsets(
                ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            )
            yield pa.record_batch(
                {"carried": run["carried"], "ids": ids, "id_bytes": id_bytes}
            )
        pa.default_memory_pool().release_unused()
