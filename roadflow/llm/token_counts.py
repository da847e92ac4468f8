"""Byte-pair encoding (BPE) token counts, computed without materializing the tokens.

Each pre-tokenized piece starts as one symbol per byte, and every merge removes one symbol. Its token count is
therefore the number of symbols minus the number of merges, so no token id lookup is needed.
"""

import json
import os
import re
import string
from collections.abc import Callable, Collection, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain, repeat
from pathlib import Path
from sys import intern

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest

from roadflow.llm.batches import broadcast_with_worker_cache, make_text_udf
from roadflow.llm.columns import add_struct_fields
from roadflow.llm.words import WHITE_SPACE, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Number of token counts for words and pieces cached per worker, at twelve bytes per entry.
_CACHE_SIZE = 2**22
_WORDS, _PIECES = 0, 1
# Latin, Greek and Cyrillic letters, none of which combines with its neighbour under Unicode normalization.
_LETTERS = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add `n_tokens`, the BPE token count of the full `text`, or 0 for null or empty text.

    `tokenizer_file` uses the JSON format of the `tokenizers` library and defaults to `DEFAULT_TOKENIZER` in the
    directory given by the TOKENIZER_DIR environment variable. Only the driver needs the file. No BOS or EOS token
    is added, and a special token appearing in the text counts as one token. No shuffle is required.

    Rows are processed independently, so duplicate rows get the same count, and empty input returns no rows.
    """
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_bytes()
    _validate_tokenizer(json.loads(tokenizer_json))
    get_counter = broadcast_with_worker_cache(
        docs.sparkSession.sparkContext, TokenCounter, tokenizer_json
    )
    count_udf = make_text_udf(
        lambda texts: list(zip(get_counter().count_texts(texts))), "n_tokens bigint"
    )
    return add_struct_fields(docs, count_udf(col("text")))


class BpeMerges:
    """A tokenizer's BPE merge rules: symbol pairs ordered by rank."""

    def __init__(self, pairs: Sequence[Sequence[str]]):
        # Maps left symbol -> right symbol -> merge rank.
        self._partners: dict[str, dict[str, int]] = {}
        for rank, (left, right) in enumerate(pairs):
            self._partners.setdefault(left, {})[intern(right)] = rank
        self._no_partners: dict[str, int] = {}
        self._products = [
            (intern(merged), self._partners.get(merged, self._no_partners))
            for merged in map("".join, pairs)
        ]

    def count(self, symbols: list[str]) -> int:
        """Apply all merges, lowest rank first and leftmost on ties, and return the merge count. Mutates `symbols`.

        Symbols form a doubly linked list. Each heap entry packs a pair's rank and position into one integer, and is
        skipped as stale if an earlier merge has changed the pair at that position.
        """
        size, merge_results = len(symbols), self._products
        # An empty sentinel both follows the last symbol and, at index -1, precedes the first.
        symbols.append("")
        rank_maps = list(map(self._partners.get, symbols, repeat(self._no_partners)))
        ranks = [*map(dict.get, rank_maps, symbols[1:]), None]
        heap = [
            rank * size + left for left, rank in enumerate(ranks) if rank is not None
        ]
        heapify(heap)
        next_indices = list(range(1, size + 2))
        prev_indices = list(range(-1, size))
        n_merges = 0
        while heap:
            entry = heappop(heap)
            rank, left = entry // size, entry % size
            if ranks[left] != rank:
                continue
            n_merges += 1
            right = next_indices[left]
            before = prev_indices[left]
            after = next_indices[right]
            next_indices[left], prev_indices[after], ranks[right] = after, left, None
            symbols[left], rank_maps[left] = merged, merged_rank_map = merge_results[
                rank
            ]
            ranks[before] = rank = rank_maps[before].get(merged)
            if rank is not None:
                heappush(heap, rank * size + before)
            ranks[left] = rank = merged_rank_map.get(symbols[after])
            if rank is not None:
                heappush(heap, rank * size + left)
        return n_merges


class TokenCounter:
    """Counts tokens for one tokenizer, using its normalizer and pre-tokenizer to produce pieces for `BpeMerges`."""

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        model = config["model"]
        self._merges = BpeMerges(
            [
                merge.split(" ") if isinstance(merge, str) else merge
                for merge in model["merges"]
            ]
        )
        self._word_end = model.get("end_of_word_suffix") or ""
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

        tokenizer = Tokenizer.from_str(
            json.dumps(
                config
                | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
            )
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._drops_white_space = self._pieces(f"a{WHITE_SPACE.decode()}b") == [
            b"a",
            b"b",
        ]
        letters = (
            {}
            if any(token[:1].isalpha() or len(token) == 1 for token in special_tokens)
            else self._letters()
        )
        punctuation = [
            char
            for char in string.punctuation
            if self._pieces(f"a{char}") == [b"a", char.encode()]
        ]
        self._spellings = str.maketrans(letters)
        self._plain_word = re.compile(
            f"({_build_char_class(letters)}+)({_build_char_class(punctuation)})?"
        )
        self._memory = _CountCache(_CACHE_SIZE)

    def count_texts(self, texts: list[bytes]) -> list[int]:
        """Return each text's token count. If the tokenizer drops whitespace, each distinct word is processed once."""
        if not self._drops_white_space:
            return self._count_whole(texts).tolist()
        words = split_words(texts, WHITE_SPACE, fold_case=False)
        counts = self._memory.counts(words.distinct(), _WORDS, self._count_whole)
        return _sum_segments(counts[words.ids], words.bounds).tolist()

    def _count_whole(self, texts: list[bytes]) -> np.ndarray:
        pieces, bounds, special_counts = [], [0], []
        for text in (text.decode(errors="replace") for text in texts):
            if word_match := self._plain_word.fullmatch(text):
                pieces.append(word_match[1].translate(self._spellings).encode())
                if word_match[2]:
                    pieces.append(word_match[2].encode())
                special_counts.append(0)
            else:
                segments = self._special.split(text)
                pieces += chain.from_iterable(map(self._pieces, segments))
                special_counts.append(len(segments) - 1)
            bounds.append(len(pieces))
        counts = self._memory.counts(pieces, _PIECES, self._count_pieces)
        return _sum_segments(counts, bounds) + np.array(special_counts, np.int64)

    def _pieces(self, text: str) -> list[bytes]:
        return [piece.encode() for piece, _ in self._split(self._normalize(text))]

    def _letters(self) -> dict[str, str]:
        """Map letters to their pre-tokenized form, if they never split a piece and encode the same at any position.

        Pre-tokenization costs as much as merging, and words made up of these letters can skip it.
        """
        if len(self._pieces(string.ascii_lowercase * 100)) != 1:
            return {}
        encodings = {letter: b"".join(self._pieces(letter)) for letter in _LETTERS}
        return {
            letter: encoded.decode()
            for letter, encoded in encodings.items()
            if encoded
            and self._pieces("?a??a?".replace("?", letter))
            == [b"?a??a?".replace(b"?", encoded)]
        }

    def _count_pieces(self, pieces: list[bytes]) -> list[int]:
        return [
            len(symbols)
            - self._merges.count([*symbols[:-1], symbols[-1] + self._word_end])
            for symbols in map(bytes.decode, pieces)
        ]


class _CountCache:
    """A fixed-size, direct-mapped cache of counts. A new entry evicts the existing one in its slot."""

    def __init__(self, size: int):
        self._entries = np.zeros(size, [("tag", np.uint64), ("count", np.int32)])

    def counts(
        self,
        keys: list[bytes],
        key_type: int,
        count_fn: Callable[[list[bytes]], Sequence[int]],
    ) -> np.ndarray:
        """Return the counts for keys of one `key_type`, passing only the cache misses to `count_fn`."""
        slots, tags = (
            np.frombuffer(
                b"".join(map(xxh3_128_digest, keys, repeat(key_type))), np.uint64
            )
            .reshape(-1, 2)
            .T
        )
        slots = slots % len(self._entries)
        entries = self._entries[slots]
        misses = np.flatnonzero(entries["tag"] != tags)
        entries["tag"] = tags
        entries["count"][misses] = count_fn([keys[index] for index in misses.tolist()])
        self._entries[slots[misses]] = entries[misses]
        return entries["count"]


def _build_char_class(characters: Collection[str]) -> str:
    return f"[{re.escape(''.join(characters))}]" if characters else "(?!)"


def _sum_segments(counts: np.ndarray, bounds: Sequence[int]) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(counts, dtype=np.int64)][bounds])


def _validate_tokenizer(config: dict) -> None:
    """Raise ValueError for tokenizers whose token count is not simply symbols minus merges."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    step_types = [
        step.get("type") for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    ]
    if model["type"] != "BPE" or "ByteLevel" not in step_types:
        raise ValueError("only byte-level BPE tokenizers can be counted")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in config["added_tokens"]:
        unsupported += [
            name for name in ("single_word", "lstrip", "rstrip") if token[name]
        ]
        unsupported += (
            ["normalized"] if token["normalized"] and config["normalizer"] else []
        )
    if unsupported:
        raise ValueError(
            f"unsupported tokenizer options: {', '.join(sorted(set(unsupported)))}"
        )
