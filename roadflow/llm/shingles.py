"""Word shingle sets, MinHash signatures and exact intersection sizes.

Each set is a sorted array of 64-bit hashes. The probability of a hash collision within a pair of documents is about
1e-10, even when both have 20,000 words.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

from roadflow.llm.words import WHITE_SPACE, split_words

SIGNATURE_TOKENS = 128
TOKEN_TYPE = np.dtype("<u2")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PERMUTATIONS = np.array(
    [xxh3_64_intdigest(b"", seed) % 2**32 | 1 for seed in range(SIGNATURE_TOKENS)],
    np.uint32,
)
_MAX_MATRIX_CELLS = 2**22


def build_shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return the distinct hashed shingles of `width` words for each text.

    A text with fewer words yields one shingle, and a text with no words yields none. Words are split on ASCII
    whitespace, with A to Z lowercased.
    """
    words = split_words(texts, WHITE_SPACE)
    hashes = np.fromiter(map(xxh3_64_intdigest, words.distinct()), np.uint64)[words.ids]
    n_words = np.diff(words.bounds)
    # Zero-pad each text so that a short one still forms a full shingle.
    shifts = np.arange(len(texts)) * width
    padded = np.zeros(len(hashes) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(hashes)) + np.repeat(shifts, n_words)] = hashes

    shingles = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        shingles += padded[offset : offset - width]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> 32

    counts = np.maximum(n_words - width + 1, n_words > 0)
    return [
        _sorted_unique(shingles[start : start + count])
        for start, count in zip(words.bounds[:-1] + shifts, counts)
    ]


def compute_minhash_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Return one MinHash signature row per set, or a row of zeros for an empty set.

    A signature holds 16 bits of the minimum shingle hash under each of `SIGNATURE_TOKENS` permutations.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    non_empty = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[non_empty]
    hashes = np.concatenate(sets).astype(np.uint32) | 1
    permuted = np.empty_like(hashes)
    signatures = np.zeros((len(sets), SIGNATURE_TOKENS), TOKEN_TYPE)
    for index, multiplier in enumerate(_PERMUTATIONS):
        signatures[non_empty, index] = (
            np.minimum.reduceat(np.multiply(hashes, multiplier, out=permuted), starts)
            >> 1
        )
    return signatures


def signature_token_sql(index: int | str) -> str:
    """Return SQL that extracts the token at a zero-based index of the binary `signature` column."""
    return f"substring(signature, {index} * {TOKEN_TYPE.itemsize} + 1, {TOKEN_TYPE.itemsize})"


def compute_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes."""
    sizes = [len(shingles) for shingles in sets]
    hashes = np.concatenate(sets)
    order = np.argsort(hashes)
    hashes = hashes[order]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    is_duplicate = np.zeros(len(hashes) + 1, bool)
    is_duplicate[1:-1] = hashes[1:] == hashes[:-1]
    # Only shingles that appear in multiple sets get a column in the incidence matrix.
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    set_ids = set_ids[is_shared]

    counts = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    chunk_size = _MAX_MATRIX_CELLS // len(sets)
    for chunk_start in range(0, n_columns, chunk_size):
        chunk = slice(
            *np.searchsorted(columns, [chunk_start, chunk_start + chunk_size])
        )
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - chunk_start)), np.float32
        )
        incidence[set_ids[chunk], columns[chunk] - chunk_start] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(counts, sizes)
    return counts


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
