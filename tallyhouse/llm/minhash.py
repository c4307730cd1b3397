"""Shingling, circulant MinHash LSH banding, and exact Jaccard comparison of a bounded number of sets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import enumerate_runs, counts_to_offsets

_UNIVERSE = 1 << 20
_SHINGLES_PER_BATCH = 512
_COLUMNS_PER_BATCH = 4096


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles; a shorter text is one shingle.

    Texts are split on ASCII whitespace, and A-Z are lower-cased. A text without words yields an empty set.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    text_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad after each text's words so that no shingle crosses into the next text.
    word_counts = np.bincount(text_indices, minlength=len(texts))
    starts = counts_to_offsets(word_counts + width)
    padded_hashes = np.zeros(starts[-1] + width, np.uint64)
    padded_hashes[np.arange(len(text_indices)) + text_indices * width] = word_hashes[
        words.indices.to_numpy()
    ]
    shingle_hashes = _hash_rows(sliding_window_view(padded_hashes, width), np.uint64(0))
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        _sorted_unique(shingle_hashes[start : start + count])
        for start, count in zip(starts, shingle_counts)
    ]


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash from two permutations (Li and Li, 2022).

    The first permutes a set's elements. The second, circularly shifted by k positions, gives signature entry k, so
    all hash values of one element are contiguous in memory.
    """

    scatter: np.ndarray
    shifts: np.ndarray

    @classmethod
    def drawn(cls, num_hashes: int, seed: int = 0) -> "CirculantMinHash":
        """Generate the permutations from a seed. NumPy freezes the ``RandomState`` stream, so all machines agree."""
        rng = np.random.RandomState(seed)
        scatter, values = (
            rng.permutation(_UNIVERSE).astype(np.int32) for _ in range(2)
        )
        return cls(
            scatter,
            sliding_window_view(
                np.concatenate([values, values[: num_hashes - 1]]), num_hashes
            ),
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the set's minimum hash per shift. The fraction two sets agree on estimates their Jaccard similarity."""
        positions = self.scatter[shingles % _UNIVERSE]
        min_hashes = np.full(self.shifts.shape[1], _UNIVERSE, np.int32)
        for start in range(0, len(positions), _SHINGLES_PER_BATCH):
            np.minimum(
                min_hashes,
                self.shifts[positions[start : start + _SHINGLES_PER_BATCH]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def band_keys(self, sets: list[np.ndarray], bands: int) -> np.ndarray:
        """Split each set's signature into equal-sized LSH bands and return one hash per band."""
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        ).reshape(len(sets), bands, -1)
        return _hash_rows(signatures, np.arange(bands, dtype=np.uint64) << 32).view(
            np.int64
        )


def cluster_by_jaccard(sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """Label each set with the lowest index in its connected component, linking sets at Jaccard >= ``min_percent``."""
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = _intersection_sizes(sets, sizes)
    adjacency = (intersections > 0) & (
        100 * intersections >= min_percent * (sizes[:, None] + sizes - intersections)
    )
    labels = np.arange(len(sets))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Multiply the set-shingle incidence matrix by its transpose. Shingles unique to one set need no column."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    frequencies = np.diff(
        np.flatnonzero(np.append(_first_occurrence_mask(shingles[order]), True))
    )
    rows = enumerate_runs(sizes)[0][order][np.repeat(frequencies > 1, frequencies)]
    columns = enumerate_runs(frequencies[frequencies > 1])[0]

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    column_count = np.count_nonzero(frequencies > 1)
    for start in range(0, column_count, _COLUMNS_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_BATCH]))
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_PER_BATCH, column_count - start)), np.float32
        )
        incidence[rows[batch], columns[batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections


def _first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[_first_occurrence_mask(sorted_values)]


def _hash_rows(values: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Hash along the last axis, mixing in each value with the multiply and shift steps of SplitMix64."""
    state = seed
    for column in np.moveaxis(values, -1, 0):
        state = (state ^ column) * np.uint64(0xBF58476D1CE4E5B9)
        state ^= state >> 27
        state *= np.uint64(0x94D049BB133111EB)
        state ^= state >> 31
    return state
