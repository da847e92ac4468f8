"""Vectorized word splitting for a batch of texts, without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b"\t\n\v\f\r "
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class WordBatch(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts. Text `i` spans `ids[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def distinct(self) -> list[bytes]:
        """Return the distinct words, indexed by word id."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()


def find_word_offsets(text: bytes, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in `text`. Separators must be ASCII characters."""
    is_word_byte = np.frombuffer(
        text.translate(bytes(code not in separators for code in range(256))), bool
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def split_words(
    texts: list[bytes], separators: bytes, fold_case: bool = True
) -> WordBatch:
    """Split UTF-8 texts on ASCII separators. `fold_case` lowercases ASCII letters only."""
    joined = separators[:1].join(texts)
    joined = joined.lower() if fold_case else joined
    starts, ends = find_word_offsets(joined, separators)
    buffers = [
        None,
        pa.py_buffer(np.r_[0, np.cumsum(ends - starts)]),
        pa.py_buffer(joined.translate(None, separators)),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_starts),
    )
