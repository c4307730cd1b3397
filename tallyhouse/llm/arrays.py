"""Vectorized Arrow and NumPy helpers for processing text batches without per-word Python loops."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 32 << 20

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these values.
_MULTIBYTE_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive batches into blocks of at least ``block_bytes``. The last block may be smaller."""
    block, buffered_bytes = [], 0
    for batch in batches:
        block.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= block_bytes:
            yield block
            block, buffered_bytes = [], 0
    if block:
        yield block


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes of a string or binary array and its value offsets, including the final end offset."""
    _, offsets, data = values.buffers()
    offset_dtype = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets, offset_dtype)[
        values.offset : values.offset + len(values) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_offsets(
    values: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Wrap the buffer of ``values`` as a binary or string array, split at the given offsets."""
    byte_offsets = pa.array(offsets.astype(np.int64) * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def concatenate_entries(indices: pa.ListArray, entries: pa.ListArray) -> pa.ListArray:
    """For each list of indices, gather the corresponding entries and concatenate them into one list."""
    gathered = entries.take(indices.flatten())
    offsets = indices.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        gathered.offsets.take(offsets - offsets[0]), gathered.values
    )


def dictionary_encode_chunks(
    columns: list[pa.Array], no_split_chars: bytes = b""
) -> tuple[pa.Array, list[pa.ListArray]]:
    """Split texts into word-sized chunks and return the chunk dictionary and each text's indices into it.

    Texts are split between an ASCII letter and an ASCII non-letter that is not in ``no_split_chars``, or before a space
    that follows a non-whitespace character. The byte-level BPE split pattern always ends a word at these boundaries,
    so the chunks can be tokenized independently.
    """
    splits = [_split_into_chunks(texts, no_split_chars) for texts in columns]
    encoded = (
        pa.chunked_array([chunks for chunks, _ in splits], pa.string())
        .dictionary_encode()
        .combine_chunks()
    )
    starts = counts_to_offsets(np.array([len(chunks) for chunks, _ in splits]))
    return encoded.dictionary, [
        pa.ListArray.from_arrays(offsets, encoded.indices.slice(start, len(chunks)))
        for start, (chunks, offsets) in zip(starts, splits)
    ]


def _split_into_chunks(
    texts: pa.Array, no_split_chars: bytes
) -> tuple[pa.Array, np.ndarray]:
    data, offsets = byte_view(texts)
    is_letter = (data | 0x20) - ord("a") < 26
    ends_word = np.arange(256) < 128
    ends_word[list(no_split_chars)] = False
    is_nonspace = data > 0x20
    is_nonspace[1:] &= ~np.isin(
        data[:-1], _MULTIBYTE_SPACE_PENULTIMATE_BYTES, kind="sort"
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_letter[:-1] & ~is_letter[1:] & ends_word[data[1:]]) | (
        is_nonspace[:-1] & (data[1:] == 0x20)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return slice_by_offsets(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    ).astype(np.int32)
